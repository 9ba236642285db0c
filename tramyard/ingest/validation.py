"""Validate feed data against the storage constraints, at value, snapshot and load level.

- `header_time`: the header time is outside the years 1 to 9999;
- `entity_id`: the entity id is not a signed 32-bit integer;
- `no_period`: an alert has no active period;
- `too_long`: a string has more code points than its column allows;
- `out_of_range`: a sequence number or time does not fit in 32 bits.

Only values that would be stored are checked, so a second period or unused translation cannot fail.
"""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame

from tramyard.feeds import EXPECTED_VERSION, FEEDS
from tramyard.functions.fields import matching_labels
from tramyard.functions.times import (
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
    feed_time,
    truncate_to_hour,
)
from tramyard.ingest.flatten import (
    CHILD_ARRAY_BY_FEED,
    FlattenOptions,
    build_column_expressions,
)
from tramyard.schemas import ALERTS, FEED_TABLES, FeedTable

_IS_INVALID_HEADER_TIME = (
    f"header_time NOT BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}"
)


class Check(NamedTuple):
    """A validation check: `column` violates `rule` where the SQL condition `broken` is true."""

    column: str
    rule: str
    broken: str


def build_checks(table: FeedTable, options: FlattenOptions) -> list[Check]:
    """Return all validation checks for a row of `table`."""
    exprs = build_column_expressions(table, options)
    checks = []
    if not table.parent:
        checks.append(Check("feed_time", "header_time", _IS_INVALID_HEADER_TIME))
        checks.append(Check("id_entity", "entity_id", f"{exprs['id_entity']} IS NULL"))
    if table is ALERTS:
        no_period = "coalesce(array_size(e.alert.active_period), 0) = 0"
        checks.append(Check("active_start", "no_period", no_period))
    for name, _, max_length, fits_32_bits in table.columns:
        if max_length:
            checks.append(
                Check(name, "too_long", f"length({exprs[name]}) > {max_length}")
            )
        if fits_32_bits:
            out_of_range = f"{exprs[name]} NOT BETWEEN {-(2**31)} AND {2**31 - 1}"
            checks.append(Check(name, "out_of_range", out_of_range))
    return checks


def _any_violation_expr(checks: list[Check]) -> str:
    return " OR ".join(f"({check.broken})" for check in checks)


def row_violations_expr(table: FeedTable, options: FlattenOptions) -> str:
    """Build a SQL array of a row's 'column:rule' violations, plus 'parent' if its parent fails."""
    conditions = {
        f"{check.column}:{check.rule}": check.broken
        for check in build_checks(table, options)
    }
    for parent in FEED_TABLES:
        if parent.name == table.parent:
            conditions["parent"] = _any_violation_expr(build_checks(parent, options))
    return matching_labels(conditions)


def find_violations(
    messages: DataFrame, options: FlattenOptions = FlattenOptions()
) -> DataFrame:
    """Return one row per column constraint violation in `messages`, in a single pass.

    Snapshots are not deduplicated first, since their few violations are cheaper to shuffle.
    """
    violation_arrays = ", ".join(
        _entity_violations_expr(table, options) for table in FEED_TABLES
    )
    return (
        messages.selectExpr("*", "posexplode(entity) AS (entity_pos, e)")
        .selectExpr("load_id", "entity_pos", f"inline(concat({violation_arrays}))")
        .select(
            "load_id", "table_name", "entity_pos", "child_pos", "column_name", "rule"
        )
        .distinct()
    )


def _entity_violations_expr(table: FeedTable, options: FlattenOptions) -> str:
    """Build a SQL array of the violations in the rows that entity `e` produces for `table`."""
    checks = build_checks(table, options)
    location = (
        f"'{table.name}' AS table_name, {'n' if table.parent else -1} AS child_pos"
    )
    check_results = ", ".join(
        f"IF({c.broken}, struct({location}, '{c.column}' AS column_name, '{c.rule}' AS rule), NULL)"
        for c in checks
    )
    violations = f"IF({_any_violation_expr(checks)}, array_compact(array({check_results})), array())"
    if table.parent:
        violations = f"flatten(transform({CHILD_ARRAY_BY_FEED[table.feed]}, (c, n) -> {violations}))"
    return f"coalesce(IF(feed = '{table.feed}', {violations}, NULL), array())"


def validate_loads(
    loads: DataFrame, options: FlattenOptions, lenient: bool = False
) -> DataFrame:
    """Add each load's sorted 'feed:error' `reasons`, and set `accepted` if none or if `lenient`.

    Besides violating the rules above, a feed can be 'missing' or 'undecodable'. Raw `files` are
    kept only for rejected loads.
    """
    errors = {}
    for feed in FEEDS:
        has_status = "status" in loads.schema[feed].dataType.names
        status = (
            f"{feed}.status"
            if has_status
            else f"IF({feed} IS NULL, 'missing', 'decoded')"
        )
        conditions = {
            name: f"{status} = '{name}'" for name in ("missing", "undecodable")
        }
        conditions |= _build_rule_conditions(feed, options)
        errors |= {
            f"{feed}:{error}": condition for error, condition in conditions.items()
        }
    with_reasons = loads.selectExpr(
        "*", f"{matching_labels(dict(sorted(errors.items())))} AS reasons"
    )
    validated = with_reasons.selectExpr(
        "*", f"{lenient} OR size(reasons) = 0 AS accepted"
    )
    if "files" in loads.columns:
        return validated.selectExpr(
            "* EXCEPT (files)", "IF(accepted, NULL, files) AS files"
        )
    return validated


def _build_rule_conditions(feed: str, options: FlattenOptions) -> dict[str, str]:
    """Map each rule to a SQL condition that is true if any row in column `feed` violates it."""
    conditions_by_rule, checks = defaultdict(list), []
    for table in (table for table in FEED_TABLES if table.feed == feed):
        # Values inherited from the parent need not be rechecked for each child row.
        checks = [
            check for check in build_checks(table, options) if check not in checks
        ]
        for rule in {check.rule for check in checks}:
            violated = _any_violation_expr(
                [check for check in checks if check.rule == rule]
            )
            child_violated = f"exists({CHILD_ARRAY_BY_FEED.get(feed)}, c -> {violated})"
            conditions_by_rule[rule].append(
                child_violated if table.parent else violated
            )
    rules = {
        rule: f"exists({feed}.entity, e -> {' OR '.join(conditions)})"
        for rule, conditions in conditions_by_rule.items()
    }
    # A snapshot with an invalid header time is unusable even if it has no rows.
    return rules | {"header_time": f"{feed}.{_IS_INVALID_HEADER_TIME}"}


def get_rejected_files(loads: DataFrame) -> DataFrame:
    """Return one row per file of each rejected load, with the load's `reasons`."""
    rejected = loads.filter("NOT accepted")
    return rejected.selectExpr("load_id", "source_id", "reasons", "inline(files)")


def build_audit_rows(loads: DataFrame) -> DataFrame:
    """Return each feed's size, version, header time and entity count, by first fetch hour."""
    feed_structs = (
        f"struct('{f}' AS feed, {f}.n_bytes, {f}.status, {f}.feed_version, {f}.header_time, "
        f"{f}.n_entities)"
        for f in FEEDS
    )
    version = "IF(status = 'decoded', coalesce(feed_version, ''), NULL)"
    return loads.selectExpr(
        "*", f"inline(array({', '.join(feed_structs)}))"
    ).selectExpr(
        "load_id",
        "feed",
        "source_id",
        f"{truncate_to_hour('first_fetched_at')} AS audit_hour",
        "n_bytes",
        "status",
        f"{version} AS feed_version",
        f"{version} <> '{EXPECTED_VERSION}' AS version_warning",
        f"IF(status = 'decoded', {feed_time('header_time')}, NULL) AS feed_time",
        "n_entities",
    )
