"""Column profiles of deliveries and loan tables.

Every profile runs as a single aggregation over the table: per-column
statistics are computed side by side in one ``agg`` (or over one fanned-out
stack of values) and only then turned into one row per column.  Nothing is
collected to the driver but the table's schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, NumericType

from loanlake import schema
from loanlake.functions import digits_only, full_match, month_date, normalize_title


def sql_text(value: str) -> str:
    """A SQL string literal of ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def stack(df: DataFrame, rows: list[list[str]], names: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """One output row per entry of ``rows`` (lists of SQL expressions).

    The whole fan-out is one ``stack`` generator, parsed once in the JVM,
    however many columns a wide table has.
    """
    body = ", ".join(e for r in rows for e in r)
    kept = [sql_name(k) for k in keep]
    return df.selectExpr(*kept, f"stack({len(rows)}, {body}) AS ({', '.join(names)})")


def _type_name(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def _value_sql(df: DataFrame, name: str) -> str:
    """A column's value as text that compares the way the value does.

    Doubles compare by value: ``-0.0`` equals ``0.0`` and every NaN is one
    value.  Other types compare exactly through their text form.
    """
    c = sql_name(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return f"CAST(CASE WHEN {c} = 0 THEN 0.0D ELSE CAST({c} AS DOUBLE) END AS STRING)"
    return f"CAST({c} AS STRING)"


def _stacked_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column position, value text) for every cell of ``columns``."""
    return stack(df, [[str(i + 1), _value_sql(df, c)] for i, c in enumerate(columns)], ["pos", "v"])


def table_shape(tables: dict[str, DataFrame], row_counts: DataFrame | None = None) -> DataFrame:
    """Row count, column count and column types of each table.

    ``row_counts`` may supply the counts as one row with a column per table
    name, when one pass over a shared source yields them all (bronze rows
    are the delivery rows the id rule keeps); the tables then contribute
    only their schemas.  Otherwise each table is counted on its own.
    """
    parts = []
    for table_name, df in tables.items():
        rows = [
            [sql_text(c), str(i + 1), sql_text(_type_name(df, c))]
            for i, c in enumerate(df.columns)
        ]
        if row_counts is None:
            counted = df.agg(F.count(F.lit(1)).alias("row_count"))
        else:
            counted = row_counts.select(F.col(sql_name(table_name)).cast("bigint").alias("row_count"))
        long = stack(counted, rows, ["column_name", "col_position", "data_type"], keep=("row_count",))
        parts.append(
            long.select(
                F.lit(table_name).alias("table_name"),
                "column_name",
                F.col("col_position").cast("int").alias("col_position"),
                "data_type",
                "row_count",
                F.lit(len(df.columns)).alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _pct(part: Column, whole: Column) -> Column:
    """100 * part / whole to two decimals, halves away from zero, exactly."""
    exact = (part.cast("decimal(20,0)") * F.lit(100)) / whole.cast("decimal(20,0)")
    return F.when(whole > 0, F.round(exact, 2).cast("double"))


def _null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, col_position, null_count, rows): one aggregate, then a stack."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)]
    rows = [[sql_text(c), str(i + 1), f"__n{i}"] for i, c in enumerate(columns)]
    long = stack(df.agg(*aggs), rows, ["column_name", "col_position", "null_count"], keep=("__rows",))
    return long.select(
        "column_name", F.col("col_position").cast("int").alias("col_position"), "null_count", "__rows"
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and null percentage (two decimals) of every column."""
    counts = _null_counts(df, df.columns)
    return counts.select(
        "column_name", "col_position", "null_count", _pct(F.col("null_count"), F.col("__rows")).alias("null_pct")
    )


def null_ranking(profile: DataFrame) -> DataFrame:
    """Rank columns by null percentage, descending; ties by position.

    The profile holds one row per column, so one ordered window is small.
    """
    order = Window.orderBy(F.desc_nulls_last("null_pct"), F.asc("col_position"))
    return profile.select(
        "column_name", "null_pct", F.row_number().over(order).cast("int").alias("rank_no")
    )


def null_count(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null count of each chosen column."""
    return _null_counts(df, columns or df.columns).select("column_name", "null_count")


def distinct_count(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact number of different values per column, null counting as one.

    All columns share one distinct aggregation over a stack of
    (column, value) pairs; partial aggregation folds repeats map-side.
    """
    cols = columns or df.columns
    stacked = _stacked_values(df, cols)
    per_col = stacked.groupBy("pos").agg(
        (F.count_distinct("v") + F.max(F.col("v").isNull().cast("int"))).alias("distinct_count")
    )
    return _every_column(per_col, cols).select(
        "column_name", F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count")
    )


def _every_column(per_col: DataFrame, cols: list[str]) -> DataFrame:
    """A row for each column of a table, with its aggregates; null ones where the table is empty."""
    names = per_col.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols, 1)], "pos int, column_name string")
    return names.join(per_col, "pos", "left")


def column_profile(df: DataFrame) -> DataFrame:
    """Nulls, null share and distinct non-null values of every column, one pass."""
    cols = df.columns
    stacked = _stacked_values(df, cols)
    per_col = stacked.groupBy("pos").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("v").isNull()).alias("null_count"),
        F.count_distinct("v").alias("distinct_non_null"),
    )
    types = F.array(*[F.lit(_type_name(df, c)) for c in cols])
    profiled = _every_column(per_col, cols).fillna(0, ["row_count", "null_count", "distinct_non_null"])
    return profiled.select(
        "column_name",
        F.element_at(types, F.col("pos")).alias("data_type"),
        "row_count",
        "null_count",
        F.try_divide(F.col("null_count").cast("double"), F.col("row_count").cast("double")).alias("null_fraction"),
        F.col("distinct_non_null").cast("bigint").alias("distinct_non_null"),
    )


# Expected formats of raw columns: column, then a regular expression the
# whole value must match.
RAW_FORMATS: list[tuple[str, str]] = [
    ("id", "^[0-9]+$"),
    ("issue_d", "^[A-Z][a-z]{2}-[0-9]{4}$"),
    ("last_pymnt_d", "^[A-Z][a-z]{2}-[0-9]{4}$"),
    ("earliest_cr_line", "^[A-Z][a-z]{2}-[0-9]{4}$"),
    ("sub_grade", "^[A-G][1-5]$"),
    ("zip_code", "^[0-9]{3}xx$"),
]


def pattern_violations(df: DataFrame, checks: list[tuple[str, str]] | None = None) -> DataFrame:
    """Non-null values of each column whose whole text fails its pattern."""
    checks = checks or RAW_FORMATS
    agg = df.agg(
        *[
            F.count_if(F.col(c).isNotNull() & ~full_match(c, p)).alias(f"__v{i}")
            for i, (c, p) in enumerate(checks)
        ]
    )
    rows = [[sql_text(c), sql_text(p), f"__v{i}"] for i, (c, p) in enumerate(checks)]
    return stack(agg, rows, ["column_name", "pattern", "violations"])


PERCENT_SIGNS: list[tuple[str, str]] = [("int_rate", "%"), ("revol_util", "%")]


def substring_count(df: DataFrame, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Rows whose raw text contains a literal needle (case-sensitive)."""
    pairs = pairs or PERCENT_SIGNS
    agg = df.agg(*[F.count_if(F.col(c).contains(s)).alias(f"__s{i}") for i, (c, s) in enumerate(pairs)])
    rows = [[sql_text(c), sql_text(s), f"__s{i}"] for i, (c, s) in enumerate(pairs)]
    return stack(agg, rows, ["column_name", "needle", "rows_containing"])


CATEGORICAL = ["loan_status", "term", "emp_length"]


def value_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows per value of each column, null its own value, most frequent first."""
    cols = columns or CATEGORICAL
    fan = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value_text")) for c in cols])
    return (
        df.select(F.inline(fan))
        .groupBy("column_name", "value_text")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy("column_name", F.desc("row_count"), F.asc_nulls_last("value_text"))
    )


def top_values(df: DataFrame, column: str = "issue_d", k: int = 10) -> DataFrame:
    """The ``k`` most frequent values; ties by value in binary order, null last."""
    counts = df.groupBy(F.col(column).cast("string").alias("value_text")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    top = counts.orderBy(F.desc("row_count"), F.asc_nulls_last("value_text")).limit(k)
    order = Window.orderBy(F.desc("row_count"), F.asc_nulls_last("value_text"))
    return top.select("value_text", "row_count", F.row_number().over(order).cast("int").alias("rank_no"))


SAMPLE_COLUMNS = ["id", "term", "int_rate", "emp_title", "emp_length", "issue_d", "annual_inc"]


def sample_values(df: DataFrame, columns: list[str] | None = None, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order: id as a number, then id text,
    then the other columns in binary order with nulls first."""
    cols = columns or SAMPLE_COLUMNS
    # Digits compare as numbers of any length: by how many there are, then as text.
    digits = F.ltrim(F.regexp_extract("id", r"^\s*(\d+)\s*$", 1), F.lit("0"))
    is_number = F.col("id").rlike(r"^\s*\d+\s*$")
    order = [F.when(is_number, x).asc_nulls_first() for x in (F.length(digits), digits)]
    order.append(F.col("id").asc_nulls_first())
    order += [F.col(c).asc_nulls_first() for c in cols if c != "id"]
    return df.select(*cols).orderBy(*order).limit(n)


def range_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Minimum and maximum of numeric and date columns; nulls and NaN ignored."""
    if columns is None:
        columns = [
            f.name
            for f in df.schema.fields
            if isinstance(f.dataType, (NumericType, DateType)) and not f.name.startswith("_")
        ]
    aggs, rows = [], []
    for i, c in enumerate(columns):
        dtype = df.schema[c].dataType
        col = F.col(c)
        if isinstance(dtype, (DoubleType, FloatType)):
            col = F.when(~F.isnan(col), col)
        aggs += [F.min(col).alias(f"__lo{i}"), F.max(col).alias(f"__hi{i}")]
        if isinstance(dtype, DateType):
            rows.append([sql_text(c), "CAST(NULL AS DOUBLE)", "CAST(NULL AS DOUBLE)", f"__lo{i}", f"__hi{i}"])
        else:
            rows.append([sql_text(c), f"CAST(__lo{i} AS DOUBLE)", f"CAST(__hi{i} AS DOUBLE)",
                         "CAST(NULL AS DATE)", "CAST(NULL AS DATE)"])
    return stack(df.agg(*aggs), rows, ["column_name", "min_number", "max_number", "min_date", "max_date"])


def sparse_columns(df: DataFrame, threshold: float = 0.9, keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns more than ``threshold`` null, marked for dropping unless kept."""
    counts = _null_counts(df, df.columns)
    frac = F.try_divide(F.col("null_count").cast("double"), F.col("__rows").cast("double"))
    return counts.select(
        "column_name",
        frac.alias("null_fraction"),
        ((frac > F.lit(threshold)) & ~F.col("column_name").isin(list(keep))).alias("to_drop"),
    )


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row; null differs from empty text, and columns stay apart."""
    return F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"}), 256)


def duplicate_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """Ids occurring in two or more rows, with copies and distinct versions.

    Only the id and a digest of each row are shuffled, and a hot id is folded before.
    """
    versions = df.select(key, row_digest(df).alias("__row")).groupBy(key, "__row").agg(F.count(F.lit(1)).alias("__copies"))
    return (
        versions.groupBy(key)
        .agg(F.sum("__copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") >= 2)
    )


def exact_duplicate_rows(deliveries: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeated rows of each delivery."""
    parts = []
    for name, df in deliveries.items():
        folded = df.groupBy(row_digest(df).alias("__row")).agg(F.count(F.lit(1)).alias("__copies"))
        parts.append(
            folded.agg(
                F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(
                F.lit(name).alias("source"),
                "row_count",
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_row_counts(df: DataFrame, partition: str = schema.PARTITION_COLUMN, key: str = "id") -> DataFrame:
    """Rows and distinct ids per partition value."""
    return df.groupBy(partition).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_ids")
    )


class LayerMismatch(ValueError):
    """Bronze and silver hold different loans."""


def layer_reconcile(bronze: DataFrame, silver: DataFrame, fail_on_mismatch: bool = True) -> DataFrame:
    """Rows and distinct ids per year partition in bronze and silver.

    With ``fail_on_mismatch`` the counts are compared at once, and a year that
    differs raises ``LayerMismatch``, whatever is done with the result.
    """
    part = schema.PARTITION_COLUMN
    b = partition_row_counts(bronze).withColumnsRenamed({"row_count": "bronze_rows", "distinct_ids": "bronze_ids"})
    s = partition_row_counts(silver).withColumnsRenamed({"row_count": "silver_rows", "distinct_ids": "silver_ids"})
    joined = b.join(s, part, "full_outer")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ["bronze_rows", "silver_rows", "bronze_ids", "silver_ids"]}
    agree = (counts["bronze_rows"] == counts["silver_rows"]) & (counts["bronze_ids"] == counts["silver_ids"])
    report = joined.select(part, *[v.alias(k) for k, v in counts.items()], agree.alias("matched"))
    if fail_on_mismatch:
        wrong = report.where("not matched").select(part).limit(5).collect()
        if wrong:
            raise LayerMismatch(f"bronze and silver differ in issue_year {', '.join(str(r[0]) for r in wrong)}")
    return report


def emp_title_counts(df: DataFrame) -> DataFrame:
    """Loans per normalized employment title, with its raw spellings counted."""
    return (
        df.select(normalize_title("emp_title").alias("title_norm"), "emp_title")
        .groupBy("title_norm")
        .agg(F.count(F.lit(1)).alias("loans"), F.count_distinct("emp_title").alias("raw_variants"))
    )


def approx_distinct_profile(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of the distinct non-null values of every column.

    Uses DataSketches HLL sketches (one compact binary buffer per column,
    merged across partitions).  ``lg_config_k = 14`` gives a relative
    standard error near 0.8%, so estimates stay well inside 5% of the
    exact count; small columns are counted exactly by the sketch's list
    mode.  Values are compared as text, with a mark before each, as sketches skip empty text.
    """
    aggs = [
        F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), lg_config_k).alias(f"__d{i}")
        for i, c in enumerate(df.columns)
    ]
    rows = [[sql_text(c), f"CAST(hll_sketch_estimate(__d{i}) AS DOUBLE)"] for i, c in enumerate(df.columns)]
    return stack(df.agg(*aggs), rows, ["column_name", "approx_distinct"])


def column_sketches(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Row count, null count and a mergeable sketch of the distinct texts of every column."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        text = F.col(sql_name(c)).cast("string")
        aggs += [F.count_if(text.isNull()).alias(f"__n{i}"), F.hll_sketch_agg(F.concat(F.lit("="), text), lg_config_k).alias(f"__s{i}")]
    rows = [[sql_text(c), f"__n{i}", f"__s{i}"] for i, c in enumerate(df.columns)]
    long = stack(df.agg(*aggs), rows, ["column_name", "null_count", "sketch"], keep=("__rows",))
    return long.select("column_name", F.col("__rows").alias("row_count"), "null_count", "sketch")


def valid_raw(df: DataFrame) -> DataFrame:
    """Raw rows whose id is ASCII digits only, kept as delivered text."""
    return df.where(digits_only("id"))


def column_anomalies(df: DataFrame, month: str = "issue_d", window: int = 12, deviations: float = 3.0) -> DataFrame:
    """Sudden changes in a column's share of nulls from one issue month to the next.

    Each month is compared with the ``window`` months before it that have rows; the first
    ones have no result.  A share is anomalous if it is more than ``deviations`` population
    standard deviations from their mean.  Rows without a loan id or a valid month are left out.

    The delivery is folded to one row per month first; the windows see one row per month and column.
    """
    columns = [c for c in df.columns if c != month]
    nulls = [F.count_if(F.col(sql_name(c)).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)]
    dated = df.where(digits_only("id")).withColumn("__month", month_date(month)).where("__month is not null")
    monthly = dated.groupBy("__month").agg(F.count(F.lit(1)).alias("__rows"), *nulls)
    rows = [[sql_text(c), f"__n{i} / __rows"] for i, c in enumerate(columns)]
    shares = stack(monthly, rows, ["column_name", "null_share"], keep=("__month", "__rows"))
    earlier = Window.partitionBy("column_name").orderBy("__month").rowsBetween(-window, -1)
    compared = shares.select(
        F.col("__month").alias("issue_month"),
        "column_name",
        F.col("__rows").alias("month_rows"),
        "null_share",
        F.avg("null_share").over(earlier).alias("usual_share"),
        F.stddev_pop("null_share").over(earlier).alias("__deviation"),
        F.count(F.lit(1)).over(earlier).alias("__months"),
    )
    change = F.abs(F.col("null_share") - F.col("usual_share"))
    anomalous = (change > 1e-9) & (change > deviations * F.col("__deviation"))
    return compared.where(F.col("__months") == window).withColumn("anomalous", anomalous).drop("__deviation", "__months")
