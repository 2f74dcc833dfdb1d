"""DataFrame plans for the trigger report and all of its upstream tables."""
