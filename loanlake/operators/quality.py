"""Data-quality rules evaluated as one aggregation per table layer.

A rule names a layer (``bronze`` or ``silver``), a column and a kind:
``not_null``, ``unique``, ``pattern``, ``accepted_values`` or ``range``.
The rules table is configuration (a few dozen rows); it is read to build
the aggregate expressions, and every layer is then scanned once with all
of its rules side by side.  A rule whose pattern or value list is null
cannot be judged and counts no violations, as in SQL's three-valued logic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loanlake.functions import full_match

RULE_KINDS = ("not_null", "unique", "pattern", "accepted_values", "range")


def breaks(rule: Row) -> Column:
    """Whether a row breaks ``rule`` by itself; any kind but ``unique``."""
    name, kind = rule["column_name"], rule["rule_kind"]
    c = F.col(name)
    present = c.isNotNull()
    if kind == "not_null":
        return c.isNull()
    if kind == "pattern":
        if rule["pattern"] is None:
            return F.lit(False)
        return present & ~full_match(c.cast("string"), rule["pattern"])
    if kind == "accepted_values":
        if rule["accepted_values"] is None:
            return F.lit(False)
        return present & ~c.cast("string").isin(list(rule["accepted_values"]))
    if kind == "range":
        as_number = c.cast("double")
        bad = F.isnan(as_number)
        if rule["min_value"] is not None:
            bad = bad | (as_number < F.lit(float(rule["min_value"])))
        if rule["max_value"] is not None:
            bad = bad | (as_number > F.lit(float(rule["max_value"])))
        return present & bad
    raise ValueError(f"rule {rule['rule_id']} has unknown kind {kind}")


def violations(rule: Row) -> Column:
    """Aggregate expression counting the rows that break ``rule``."""
    if rule["rule_kind"] == "unique":
        c = F.col(rule["column_name"])
        return F.count(c) - F.count_distinct(c)
    return F.count_if(breaks(rule))


def require_known(rules: list[Row], columns: dict[str, list[str]]) -> None:
    """Fail if a rule names an unknown layer, or a column that its layer lacks."""
    for rule in rules:
        if rule["layer"] not in columns:
            raise ValueError(f"rule {rule['rule_id']} names unknown layer {rule['layer']}")
        if rule["column_name"] not in columns[rule["layer"]]:
            raise ValueError(f"rule {rule['rule_id']} checks missing column {rule['column_name']}")


def quality_checks(
    rules: DataFrame, layers: dict[str, DataFrame], columns: dict[str, list[str]] | None = None
) -> DataFrame:
    """Violations of every rule against its layer, one row per rule.

    Layers given as the same DataFrame (for example silver standing for
    bronze too, as it holds every bronze column and row unchanged) share one
    aggregation, so the table is scanned once for all their rules.  ``columns``
    names the columns that a layer really has, where its DataFrame holds more.
    """
    by_frame: dict[int, list[tuple[str, Row]]] = {}
    frames: dict[int, DataFrame] = {}
    chosen = rules.orderBy("rule_id").collect()
    require_known(chosen, {name: frame.columns for name, frame in layers.items()} | (columns or {}))
    for rule in chosen:
        frame = layers[rule["layer"]]
        frames[id(frame)] = frame
        by_frame.setdefault(id(frame), []).append((rule["layer"], rule))
    parts = []
    for key, layer_rules in by_frame.items():
        layer = frames[key]
        aggs = [F.count(F.lit(1)).alias("__rows")]
        aggs += [violations(r).cast("bigint").alias(f"__v{i}") for i, (_, r) in enumerate(layer_rules)]
        structs = [
            F.struct(
                F.lit(r["rule_id"]).alias("rule_id"),
                F.lit(r["column_name"]).alias("column_name"),
                F.lit(r["rule_kind"]).alias("rule_kind"),
                F.lit(r["severity"]).alias("severity"),
                F.col("__rows").alias("checked_rows"),
                F.col(f"__v{i}").alias("violations"),
                (F.col(f"__v{i}") == 0).alias("passed"),
            )
            for i, (_, r) in enumerate(layer_rules)
        ]
        parts.append(layer.agg(*aggs).select(F.inline(F.array(*structs))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
