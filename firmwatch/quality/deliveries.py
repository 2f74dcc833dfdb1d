"""Find data quality issues in the source files so that data providers can fix them."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from firmwatch.session import small_task_settings
from firmwatch.sources.schemas import (
    CLIENT_COUNTS,
    COMPANIES,
    CREDIT_ORGS,
    CURATORS,
    FORMS,
    LICENSES,
    LINES,
    OWN_FUNDS,
    RATINGS,
    REGISTERS,
    REQUIRED_FUNDS,
    SOURCE_TABLES,
    Table,
)
from firmwatch.sources.source import Source
from firmwatch.storage.scratch import materialize

# Parent key columns, and the foreign key columns of the same name that reference them.
_REFERENCED_KEYS = {COMPANIES: ("id", "inn"), FORMS: ("form_id",), LINES: ("line_id",)}
_FOREIGN_KEYS = {
    OWN_FUNDS: ("id", "form_id", "line_id"),
    REQUIRED_FUNDS: ("id", "form_id", "line_id"),
    LICENSES: ("id",),
    CLIENT_COUNTS: ("inn",),
    RATINGS: ("inn",),
    CURATORS: ("inn",),
    CREDIT_ORGS: ("inn",),
}


def find_key_violations(source: Source) -> DataFrame:
    """Find null, duplicate and conflicting keys in each keyed snapshot."""

    def find_table_violations(table: Table) -> DataFrame:
        return (
            source.rows(table)
            .groupBy("load_ts", *table.columns)
            .count()
            .groupBy("load_ts", col(table.key).alias("key_value"))
            .agg(expr("sum(count) AS row_count"), expr("count(*) AS variants"))
            .filter("key_value IS NULL OR row_count > 1")
            .withColumn("source", lit(table.name))
        )

    problem_sql = "CASE WHEN key_value IS NULL THEN 'null_key' WHEN variants > 1 THEN 'conflict' END"
    # Keep tasks small: nearly every row is its own group, and 1 MB of snapshots can hold 1M rows.
    with small_task_settings(source.spark, "2m"):
        combined_df = reduce(
            DataFrame.unionByName, map(find_table_violations, (*REGISTERS, FORMS))
        )
        violations_df = materialize(combined_df, "violations")
    return violations_df.withColumn(
        "problem", coalesce(expr(problem_sql), lit("repeat"))
    ).select("source", "load_ts", "key_value", "problem", "row_count", "variants")


def find_length_violations(source: Source) -> DataFrame:
    """Find strings that exceed the schema's maximum length, grouped by table, column and key."""

    def compute_lengths(table: Table) -> DataFrame:
        length_structs_sql = ", ".join(
            f"struct('{field.name}' AS column_name, {field.longest} AS allowed, "
            f"length({field.name}) AS characters)"
            for field in table.fields
            if field.longest
        )
        return source.raw(table).selectExpr(
            f"'{table.name}' AS source",
            f"{table.key} AS key_value",
            "load_ts",
            f"inline(array({length_structs_sql}))",
        )

    tables_with_limits = (
        table for table in SOURCE_TABLES if any(field.longest for field in table.fields)
    )
    return (
        reduce(DataFrame.unionByName, map(compute_lengths, tables_with_limits))
        .filter("characters > allowed")
        .groupBy("source", "column_name", "key_value", "allowed")
        .agg(
            expr("count(*) AS row_count"),
            expr("max(characters) AS longest"),
            expr("min(load_ts) AS first_load_ts"),
        )
    )


def _unpivot_values(
    source: Source, columns_by_table: dict[Table, tuple[str, ...]]
) -> DataFrame:
    """Unpivot the given columns to one row per non-null value, scanning each table once."""
    unpivoted_dfs = (
        source.raw(table)
        .unpivot("load_ts", list(columns), "column_name", "missing_value")
        .withColumn("source", lit(table.name))
        for table, columns in columns_by_table.items()
    )
    return reduce(DataFrame.unionByName, unpivoted_dfs).filter(
        "missing_value IS NOT NULL"
    )


def find_orphan_keys(source: Source) -> DataFrame:
    """Find firm, form and line foreign keys that have no parent row in any load."""
    join_keys = ["column_name", "missing_value"]
    return (
        _unpivot_values(source, _FOREIGN_KEYS)
        .groupBy("source", *join_keys)
        .agg(expr("count(*) AS row_count"), expr("min(load_ts) AS first_load_ts"))
        .join(
            _unpivot_values(source, _REFERENCED_KEYS).select(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )
        .select("source", *join_keys, "row_count", "first_load_ts")
    )
