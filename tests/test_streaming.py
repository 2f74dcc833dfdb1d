"""Streaming results match full-table SQL despite out-of-order batches, restarts and crashes."""

from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from firmwatch.jobs.histories import quarantine_table_name
from firmwatch.plans.registers import COMPANY_HISTORY
from firmwatch.plans.supervision import Supervision
from firmwatch.sources.schemas import (
    CLIENT_COUNTS,
    COMPANIES,
    OWN_FUNDS,
    RATINGS,
    REQUIRED_FUNDS,
)
from firmwatch.sql_specs import sql_spec
from firmwatch.storage.scratch import application_folder
from firmwatch.storage.warehouse import Draft
from firmwatch.streaming import alerts, deliveries, facts
from firmwatch.streaming.commits import read_stream
from tests.helpers import bag
from tests.parity import assert_matches_sql
from tests.sample_sources import LOADS, generate_messy_tables, write_table

TABLES = generate_messy_tables(seed=1)


@pytest.fixture(scope="module")
def registers(spark, messy_dir):
    return Supervision.over(spark, messy_dir)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a helper that writes a batch of input files and runs a streaming job to completion."""

    def write_batch_and_run(start_query, batch):
        for table, rows in batch.items():
            landing_dir = tmp_path / table.name
            write_table(
                landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
                table.name,
                rows,
            )
        streams = (
            read_stream(spark, str(tmp_path / table.name), table) for table in batch
        )
        start_query(*streams, warehouse=warehouse).awaitTermination()

    return write_batch_and_run


def shuffled_halves(*tables):
    rows_by_table = {table: TABLES[table.name] for table in tables}
    shuffled = {
        table: Random(1).sample(rows, len(rows))
        for table, rows in rows_by_table.items()
    }
    return [
        {table: rows[offset::2] for table, rows in shuffled.items()}
        for offset in (0, 1)
    ]


@pytest.mark.parametrize(
    ("job", "tables", "stored", "statement"),
    [
        (
            facts.keep_client_totals,
            [CLIENT_COUNTS],
            facts.CLIENT_TOTALS,
            "client_indicator",
        ),
        (alerts.keep_funds_alerts, [OWN_FUNDS], alerts.FUNDS_ALERTS, "funds_alerts"),
        (
            alerts.keep_shortfall_alerts,
            [OWN_FUNDS, REQUIRED_FUNDS],
            alerts.SHORTFALL_ALERTS,
            "shortfall_alerts",
        ),
    ],
    ids=["client_totals", "funds_alerts", "shortfall_alerts"],
)
def test_results_are_independent_of_arrival_order(
    feed, warehouse, registers, messy_dir, job, tables, stored, statement
):
    for batch in shuffled_halves(*tables):
        feed(partial(job, registers=registers, buckets=2), batch)
    assert assert_matches_sql(
        stored.read(warehouse.published()), sql_spec(statement), messy_dir
    )


def test_backdated_ratings_split_existing_intervals(feed, warehouse, messy_dir):
    for batch in shuffled_halves(RATINGS):
        feed(facts.keep_rating_intervals, batch)
    intervals = facts.RATING_INTERVALS.read(warehouse.published()).drop("load_ts")
    assert_matches_sql(intervals, sql_spec("category_intervals"), messy_dir)


def test_snapshots_in_same_batch_are_versioned_separately(feed, warehouse, messy_dir):
    for loads in (LOADS[:3], LOADS[3:]):
        rows = [row for row in TABLES[COMPANIES.name] if row[-1] in loads]
        feed(
            partial(deliveries.keep_history, history=COMPANY_HISTORY), {COMPANIES: rows}
        )
    history = warehouse.published().read(COMPANY_HISTORY.name).drop("load_ts")
    assert_matches_sql(history, sql_spec("company_history"), messy_dir)


@pytest.mark.parametrize("after_publishing", [False, True])
def test_batch_is_committed_exactly_once_after_crash(
    feed, warehouse, messy_dir, monkeypatch, after_publishing
):
    first_batch, second_batch = shuffled_halves(OWN_FUNDS)
    original_publish = Draft.publish
    ingest = partial(facts.ingest_form_lines, buckets=2)

    def simulate_crash(draft):
        if after_publishing:
            original_publish(draft)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(Draft, "publish", simulate_crash)
        feed(ingest, first_batch)
    feed(ingest, second_batch)

    edition = warehouse.published()
    lines = facts.FORM_LINES.read(edition)
    assert_matches_sql(lines, sql_spec("distinct_form_lines"), messy_dir)
    accepted_count = lines.selectExpr("sum(copies)").first()[0]
    assert accepted_count + edition.read(
        facts.REJECTED_FORM_LINES_TABLE
    ).count() == len(TABLES[OWN_FUNDS.name])


def test_snapshot_stream_quarantines_null_and_conflicting_keys(feed, warehouse):
    firms = [(1, "А"), (2, "Б"), (2, "В"), (None, "Г"), (None, "Г")]
    rows = [(firm_id, 10, name, None, None, LOADS[0]) for firm_id, name in firms]
    feed(partial(deliveries.keep_history, history=COMPANY_HISTORY), {COMPANIES: rows})
    rejected = warehouse.published().read(quarantine_table_name(COMPANY_HISTORY))
    assert sorted(bag(rejected, "name", "problem", "row_count")) == [
        ("Б", "conflict", 1),
        ("В", "conflict", 1),
        ("Г", "null_key", 2),
    ]


def test_micro_batches_do_not_leak_scratch_tables(spark, warehouse, tmp_path):
    for batch_id in range(10):
        rating = batch_id % 3, "Малые", LOADS[batch_id % 5], LOADS[0]
        write_table(
            tmp_path / "landing" / f"{batch_id}.parquet", RATINGS.name, [rating]
        )
    ratings = read_stream(
        spark, str(tmp_path / "landing"), RATINGS, maxFilesPerTrigger="1"
    )
    scratch_dir = Path(application_folder(spark))
    paths_before = set(scratch_dir.iterdir())
    facts.keep_rating_intervals(ratings, warehouse).awaitTermination()
    assert warehouse.published().number == 10
    assert set(scratch_dir.iterdir()) == paths_before


def test_updating_few_keys_rewrites_small_fraction_of_table(feed, warehouse):
    def make_ratings_batch(num_firms, start_ts):
        return {
            RATINGS: [(inn, "Малые", start_ts, start_ts) for inn in range(num_firms)]
        }

    table = facts.RATING_INTERVALS
    feed(
        partial(facts.keep_rating_intervals, buckets=100),
        make_ratings_batch(20_000, LOADS[0]),
    )
    buckets_before = warehouse.published().parts(table.name)
    feed(facts.keep_rating_intervals, make_ratings_batch(5, LOADS[1]))

    edition = warehouse.published()
    rewritten_buckets = [
        bucket
        for bucket, current in edition.parts(table.name).items()
        if current != buckets_before[bucket]
    ]
    assert table.read(edition).count() == 20_005
    assert table.read(edition, rewritten_buckets).count() < 0.06 * 20_000
    with pytest.raises(ValueError, match="stored in 100 buckets"):
        feed(
            partial(facts.keep_rating_intervals, buckets=7),
            make_ratings_batch(1, LOADS[2]),
        )
