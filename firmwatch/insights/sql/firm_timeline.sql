-- uses: live_companies, curator_history, live_curators, category_intervals
WITH cuts AS (
    SELECT id, effective_from AS moment FROM live_companies
    UNION
    SELECT id, other.effective_from
    FROM live_companies
    JOIN (SELECT inn, effective_from FROM curator_history
          UNION SELECT inn, effective_from FROM category_intervals) other USING (inn)
), pieces AS (
    SELECT f.id, moment,
           least(f.effective_to,
                 lead(moment) OVER (PARTITION BY f.id ORDER BY moment) - INTERVAL 1 SECOND)
               AS until,
           {inn: f.inn, name: name, curator: curator, department: department, category: category}
               AS state
    FROM cuts
    JOIN live_companies f ON f.id = cuts.id AND moment BETWEEN f.effective_from AND f.effective_to
    LEFT JOIN live_curators u
           ON u.inn = f.inn AND moment BETWEEN u.effective_from AND u.effective_to
    LEFT JOIN category_intervals g
           ON g.inn = f.inn AND moment BETWEEN g.effective_from AND g.effective_to
), marked AS (
    SELECT *, lag(state) OVER in_order IS DISTINCT FROM state
              OR lag(until) OVER in_order + INTERVAL 1 SECOND < moment AS starts
    FROM pieces
    WINDOW in_order AS (PARTITION BY id ORDER BY moment)
), states AS (
    SELECT id, min(moment) AS valid_from, max(until) AS valid_to, state
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY moment) AS state_no FROM marked)
    GROUP BY id, state_no, state
)
SELECT id, valid_from, valid_to, state.* FROM states
