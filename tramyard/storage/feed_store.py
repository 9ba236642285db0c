"""The store that loads are committed to: the five feed tables and their metadata tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tramyard.operators.basics import force_shuffle_join, aggregate_by, union_all
from tramyard.schemas import FEED_TABLES, PARENT_TABLES, SCHEMAS, FeedTable
from tramyard.storage.sql_names import CatalogViews
from tramyard.storage.table_set import TableSet, View

# Partition expression for the five feed tables. Child rows use the same part name as their parent.
FEED_DATE = "date(feed_time)"

# Columns that identify a stored snapshot.
SNAPSHOT_KEY = ("source_id", "load_id", "feed_time")

JOURNAL_COUNT_COLUMNS = (
    "n_stored",
    "n_rejected",
    *(f"n_{table.name}" for table in FEED_TABLES),
)

STORE_SCHEMAS = {
    **{table.name: table.schema for table in FEED_TABLES},
    "feed_loads": SCHEMAS["feed_loads"],
    "faulty_loads": "load_id bigint, source_id bigint, accepted boolean, reasons array<string>",
    "dropped_rows": (
        "load_id bigint, source_id bigint, table_name string, entity_pos int, child_pos int, "
        "reasons array<string>, row_json string"
    ),
    "waiting_files": SCHEMAS["feed_files"],
    "routine_failures": "commit_number bigint, routine string, error string, failed_at timestamp",
    "landed_files": (
        "load_id bigint, source_id bigint, feed string, path string, fetched_at timestamp_ntz, "
        "modified_at timestamp_ntz, n_bytes bigint, sha256 string, commit_number bigint, "
        "outcome string"
    ),
    "run_journal": (
        "run_no int, commit_number bigint, event string, started_at timestamp_ntz, "
        f"recorded_at timestamp_ntz, {' bigint, '.join(JOURNAL_COUNT_COLUMNS)} bigint, error string"
    ),
}


class FeedStore(TableSet):
    """The five feed tables, committed atomically with these metadata tables:

    - `feed_loads`: every committed load, including those whose feeds were empty;
    - `faulty_loads`: each load's validation errors, and whether it was accepted anyway;
    - `dropped_rows`: invalid rows dropped by a lenient load;
    - `waiting_files`: files that arrived before the rest of their load;
    - `routine_failures`: errors raised by post-load routines;
    - `landed_files`: every file ingested from a landing zone, with the outcome of its load;
    - `run_journal`: ingest job runs, with their batches and failures.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, STORE_SCHEMAS)

    def adopt(self, dirs_by_table: Mapping[str, Sequence[str]]) -> View:
        """Initialize a new store from existing Parquet table directories, without copying them.

        Adopted files are never modified. Deletes write the remaining rows to store-managed paths.
        """
        change = self.begin(create=True)
        for table in dirs_by_table:
            change.adopt(table, dirs_by_table[table])
        return change.commit()

    def name_tables(self, schema: str, create: bool) -> None:
        """Register the five feed tables as catalog views named `<schema>.<table>`.

        The schema name is persisted in the store, so any job that commits later updates the views.
        """
        self.ensure_tables(create)
        change = self.begin()
        CatalogViews(self.spark, schema).attach(change.base, create)
        if change.catalog_schema != schema:
            change.catalog_schema = schema
            change.commit()

    def publish(self, base: View, state: dict) -> View:
        view = super().publish(base, state)
        has_changed = any(
            base.parts(table.name) != view.parts(table.name) for table in FEED_TABLES
        )
        if view.catalog_schema and has_changed:
            CatalogViews(self.spark, view.catalog_schema).follow(view)
        return view


def count_rows_by_table(
    view: View, group_by: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows` per `table_name` and `group_by` expressions over the snapshot key columns.

    Child rows are counted under their parent's source, load and feed time. The columns in `summed`
    are summed in the same pass. Each table is scanned once.
    """
    count_dfs = [
        _count_rows_per_parent(view, parent, summed) for parent in PARENT_TABLES
    ]
    sum_exprs = {name: f"sum({name})" for name in ("n_rows", *summed)}
    return aggregate_by(union_all(count_dfs), ["table_name", *group_by], **sum_exprs)


def _count_rows_per_parent(
    view: View, parent: FeedTable, summed: Sequence[str]
) -> DataFrame:
    """Return one count row for each `parent` row, plus one that counts its children, if any."""
    df = view.read(parent.name)
    parent_values = (name if name in parent.column_names else "NULL" for name in summed)
    stack_rows = [[f"'{parent.name}'", "1L", *parent_values]]
    for child in (table for table in FEED_TABLES if table.parent == parent.name):
        sum_exprs = {
            name: f"sum({name})" for name in summed if name in child.column_names
        }
        join_key = f"{child.parent_key} AS oid"
        child_counts_df = aggregate_by(
            view.read(child.name), [join_key], n_rows="count(*)", **sum_exprs
        )
        df = df.join(
            force_shuffle_join(child_counts_df.alias(child.name)), "oid", "left"
        )
        child_values = (
            f"{child.name}.{name}" if name in sum_exprs else "NULL" for name in summed
        )
        stack_rows.append([f"'{child.name}'", f"{child.name}.n_rows", *child_values])
    stack_args = ", ".join(value for row in stack_rows for value in row)
    aliases = ", ".join(["table_name", "n_rows", *summed])
    stacked_df = df.selectExpr(
        *SNAPSHOT_KEY, f"stack({len(stack_rows)}, {stack_args}) AS ({aliases})"
    )
    return stacked_df.filter("n_rows IS NOT NULL")


def with_table_row_counts(
    df: DataFrame, view: View, key: str, summed: Sequence[str] = ()
) -> DataFrame:
    """Add `n_<table>` per feed table and `<column>_sum` per `summed` column, joined on `key`."""
    agg_exprs = {
        f"n_{t.name}": f"sum(IF(table_name = '{t.name}', n_rows, 0))"
        for t in FEED_TABLES
    }
    agg_exprs |= {f"{name}_sum": f"sum({name})" for name in summed}
    counts_df = aggregate_by(
        count_rows_by_table(view, [key], summed), [key], **agg_exprs
    )
    return df.join(counts_df, key, "left").fillna(0, list(agg_exprs))
