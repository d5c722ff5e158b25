"""Portfolio metrics over the silver table.

Conventions shared by every metric:

* Every silver row counts; repeated rows are not merged unless stated.
* Money is summed exactly, as ``decimal(28,2)``, and cast to double once
  at the end; a ratio divides the two finished sums once.
* A sum over only nulls is null, and a ratio with a zero or null
  denominator is null.
* *Bad* is bucket ``default`` or ``charged_off``; *open* is
  ``out_prncp > 0`` and not ``charged_off``.

Each metric aggregates first and only then windows or joins, so the
shuffles carry partial aggregates, not loan rows, and a hot key (one state
holding a third of the book) is folded map-side before it is shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake import schema
from loanlake.functions import first_int, month_date, months_apart

MONEY = "decimal(28,2)"


def money(c: str | Column) -> Column:
    """Money as an exact decimal; values out of range become null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(MONEY)


def money_sum(c: str | Column) -> Column:
    return F.sum(money(c))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as doubles; null for a zero or null denominator."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def is_bad(bucket: str = "delinquency_bucket") -> Column:
    return F.col(bucket).isin(*schema.BAD_BUCKETS)


def is_charged_off(bucket: str = "delinquency_bucket") -> Column:
    return F.col(bucket) == schema.CHARGED_OFF


def is_open() -> Column:
    return (F.col("out_prncp") > 0) & (F.col("delinquency_bucket") != schema.CHARGED_OFF)


def band(c: str | Column, width: float) -> Column:
    """``floor(c / width) * width`` as a double; null and NaN pass through."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), col).otherwise((F.floor(col / width) * width).cast("double"))


def portfolio_performance(silver: DataFrame, by: tuple[str, ...] = (), as_of: date | None = None) -> DataFrame:
    """Loans and money per delinquency bucket (and ``by`` groups).

    With ``as_of``, the whole months from the last payment to it are a group too.
    """
    keys = [*by, "delinquency_bucket"]
    if as_of is not None:
        keys.append(months_apart(F.col("last_pymnt_d_parsed"), F.lit(as_of)).alias("months_since_payment"))
    return silver.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loans"),
        money_sum("funded_amnt").cast("double").alias("funded_amount"),
        money_sum("out_prncp").cast("double").alias("outstanding_principal"),
        money_sum("total_rec_prncp").cast("double").alias("principal_received"),
        money_sum("total_rec_int").cast("double").alias("interest_received"),
        money_sum("total_rec_late_fee").cast("double").alias("fees_received"),
    )


def delinquency_ageing(silver: DataFrame, as_of: date | None = None) -> DataFrame:
    """Loans and outstanding principal per bucket and months since last payment.

    One scan: rows are first folded per (bucket, last payment month); the
    default ``as_of`` (latest payment month) is then read off those few
    folded rows instead of a second pass over the table.
    """
    folded = silver.groupBy("delinquency_bucket", F.col("last_pymnt_d_parsed").alias("paid")).agg(
        F.count(F.lit(1)).alias("loans"), money_sum("out_prncp").alias("principal")
    )
    ref = F.lit(as_of).cast("date") if as_of is not None else F.max("paid").over(Window.partitionBy())
    return (
        folded.select("*", months_apart(F.col("paid"), ref).alias("months_since_payment"))
        .groupBy("delinquency_bucket", "months_since_payment")
        .agg(
            F.sum("loans").alias("loans"),
            F.sum("principal").cast("double").alias("outstanding_principal"),
        )
    )


PERIODS = ("month", "quarter", "year")


def origination_mix(
    silver: DataFrame, dimensions: tuple[str, ...] = ("grade", "purpose", "addr_state"), period: str = "month"
) -> DataFrame:
    """Loans, volume and share of the period's volume per issue period and value.

    ``period`` is ``month``, ``quarter`` or ``year``; the column ``issue_<period>`` holds its
    first day.  One scan feeds every dimension: each row is fanned out once per
    dimension before the partial aggregation.
    """
    if period not in PERIODS:
        raise ValueError(f"period {period} is none of {', '.join(PERIODS)}")
    issued = f"issue_{period}"
    fan = F.inline(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value_text")) for d in dimensions])
    )
    stacked = silver.select(
        F.trunc("issue_d_parsed", period).alias(issued), money("loan_amnt").alias("amount"), fan
    )
    agg = stacked.groupBy("dimension", issued, "value_text").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("volume")
    )
    period_total = F.sum("volume").over(Window.partitionBy("dimension", issued))
    return agg.select(
        "dimension",
        issued,
        "value_text",
        "loans",
        F.col("volume").cast("double").alias("volume"),
        ratio(F.col("volume"), period_total).alias("share"),
    )


def origination_monthly(silver: DataFrame) -> DataFrame:
    """Monthly originations with running totals since the first month."""
    monthly = (
        silver.where(F.col("issue_d_parsed").isNotNull())
        .groupBy(F.col("issue_d_parsed").alias("issue_month"))
        .agg(F.count(F.lit(1)).alias("loans"), money_sum("loan_amnt").alias("volume"))
    )
    # One row per month, so a single ordered window stays small at any scale.
    running = Window.orderBy("issue_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "issue_month",
        "loans",
        F.col("volume").cast("double").alias("volume"),
        F.sum("loans").over(running).alias("cumulative_loans"),
        F.sum("volume").over(running).cast("double").alias("cumulative_volume"),
    )


def vintage_curves(silver: DataFrame, as_of: date | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Cumulative bad rate per issue-month cohort (and ``by`` groups) and month on book.

    A bad loan counts from its last payment month, or from month 0 when
    that is missing or precedes issue.  Months on book run without gaps
    from 0 to the cohort's age at ``as_of`` (default: latest payment month
    of any row).  Null group values form their own group.

    The table is scanned once: rows fold to (cohort, group, bad offset)
    counts, and everything after works on those folded rows, bounded by
    months x groups x months whatever the size of the book.
    """
    cohort = F.col("issue_d_parsed")
    keys = ["cohort", *by]
    bad_month = F.greatest(F.col("last_pymnt_d_parsed"), cohort)
    folded = (
        silver.select(
            cohort.alias("cohort"),
            *by,
            F.when(is_bad(), months_apart(cohort, bad_month)).alias("bad_offset"),
            "last_pymnt_d_parsed",
        )
        .groupBy(*keys, "bad_offset")
        .agg(F.count(F.lit(1)).alias("n"), F.max("last_pymnt_d_parsed").alias("paid"))
    )
    ref = F.lit(as_of).cast("date") if as_of is not None else F.max("paid").over(Window.partitionBy())
    group = Window.partitionBy(*keys)
    dated = folded.select(
        *keys,
        "bad_offset",
        "n",
        F.sum("n").over(group).alias("cohort_loans"),
        months_apart(F.col("cohort"), ref).alias("age"),
        F.row_number().over(group.orderBy(F.asc_nulls_first("bad_offset"))).alias("first"),
    ).where(F.col("cohort").isNotNull() & (F.col("age") >= 0))
    cell = lambda m, bad: F.struct(m.cast("int").alias("m"), bad.cast("bigint").alias("bad"))
    grid = F.transform(F.sequence(F.lit(0), F.col("age")), lambda m: cell(m, F.lit(0)))
    own = F.when(F.col("bad_offset").isNotNull(), F.array(cell(F.col("bad_offset"), F.col("n")))).otherwise(
        F.array().cast("array<struct<m:int,bad:bigint>>")
    )
    contributions = F.when(F.col("first") == 1, F.concat(grid, own)).otherwise(own)
    cells = (
        dated.select(*keys, "cohort_loans", "age", F.inline(contributions))
        .where(F.col("m") <= F.col("age"))
        .groupBy(*keys, "m")
        .agg(F.max("cohort_loans").alias("cohort_loans"), F.sum("bad").alias("bad"))
    )
    running = Window.partitionBy(*keys).orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = F.sum("bad").over(running)
    return cells.select(
        *keys,
        F.col("m").alias("months_on_book"),
        "cohort_loans",
        cumulative.alias("cumulative_bad"),
        ratio(cumulative, F.col("cohort_loans")).alias("cumulative_bad_rate"),
    )


def vintage_by_grade(silver: DataFrame, as_of: date | None = None) -> DataFrame:
    """Vintage curves split by grade."""
    return vintage_curves(silver, as_of, by=("grade",))


def _distinct_loans(silver: DataFrame) -> DataFrame:
    """Distinct silver rows, keyed on the kept columns.

    Silver's derived columns are functions of the kept columns and its
    lineage is constant within a delivery, so distinct kept values are
    distinct silver rows; the shuffle carries 34 columns, not 48.
    """
    return silver.select(*schema.KEPT_NAMES, "delinquency_bucket").distinct()


def roll_rates(previous: DataFrame, current: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Where open loans of each bucket move between two snapshots.

    Each open row of ``previous`` pairs with every row of ``current`` of the
    same id; an id absent from ``current`` goes to ``exited`` and a current
    loan with no balance left to ``paid_off``.  Pairs are counted, never
    listed: both sides are first reduced to (id, bucket) counts, so the
    join carries at most a few rows per id however often it repeats.
    ``by`` splits the flows by columns of the earlier row (such as grade);
    shares are then per starting bucket within each split.
    """
    opened = (
        _distinct_loans(previous.where(is_open()))
        .groupBy("id", F.col("delinquency_bucket").alias("from_bucket"), *by)
        .agg(F.count(F.lit(1)).alias("n_prev"), money_sum("out_prncp").alias("balance_prev"))
    )
    to_bucket = (
        F.when(
            (F.col("delinquency_bucket") == "current") & (F.col("out_prncp") == 0), F.lit("paid_off")
        ).otherwise(F.col("delinquency_bucket"))
    )
    landed = (
        _distinct_loans(current)
        .groupBy("id", to_bucket.alias("to_bucket"))
        .agg(F.count(F.lit(1)).alias("n_next"))
    )
    pairs = opened.join(landed, "id", "left")
    mult = F.coalesce(F.col("n_next"), F.lit(1))
    flows = pairs.groupBy(
        *by, "from_bucket", F.coalesce(F.col("to_bucket"), F.lit("exited")).alias("to_bucket")
    ).agg(
        F.sum(F.col("n_prev") * mult).alias("loans"),
        F.sum(F.col("balance_prev") * mult).alias("opening_balance"),
    )
    per_from = Window.partitionBy(*by, "from_bucket")
    return flows.select(
        *by,
        "from_bucket",
        "to_bucket",
        "loans",
        F.col("opening_balance").cast("double").alias("opening_balance"),
        ratio(F.col("loans"), F.sum("loans").over(per_from)).alias("loan_share"),
        ratio(F.col("opening_balance"), F.sum("opening_balance").over(per_from)).alias("balance_share"),
    )


LATE_BUCKETS = ("late_early", "late_late", "default")
CURED_BUCKETS = ("current", "paid_off")


def cure_rates(rates: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Share of late open loans that are current or paid off in the next snapshot.

    ``rates`` is a roll-rate table (optionally split ``by`` columns); only
    late starting buckets are kept.  Both a loan-count and a balance-weighted
    cure rate are given.
    """
    cured = F.col("to_bucket").isin(*CURED_BUCKETS)
    return (
        rates.where(F.col("from_bucket").isin(*LATE_BUCKETS))
        .groupBy(*by, "from_bucket")
        .agg(
            F.sum("loans").alias("loans"),
            F.sum(F.when(cured, F.col("loans")).otherwise(F.lit(0))).alias("cured_loans"),
            F.sum(F.col("opening_balance").cast(MONEY)).alias("balance"),
            F.sum(F.when(cured, F.col("opening_balance").cast(MONEY)).otherwise(F.lit(0).cast(MONEY))).alias("cured_balance"),
        )
        .select(
            *by,
            "from_bucket",
            "loans",
            "cured_loans",
            ratio("cured_loans", "loans").alias("cure_rate"),
            ratio("cured_balance", "balance").alias("balance_cure_rate"),
        )
    )


def prepayment_by_vintage(previous: DataFrame, current: DataFrame, delivery_month: date) -> DataFrame:
    """Open loans paid off before maturity between two snapshots, per issue year and term.

    An open row of ``previous`` is prepaid when some row of its id in
    ``current`` is current with no balance left and the loan is younger
    than its term at ``delivery_month`` (both known).  The later side is
    reduced to one flag per id first, so the join never pairs rows.
    ``prepayment_rate`` is the prepaid share of the open balance over the
    month (single-month mortality).
    """
    paid_off = (F.col("delinquency_bucket") == "current") & (F.col("out_prncp") == 0)
    landed = current.groupBy("id").agg(F.max(paid_off).alias("paid_off"))
    opened = _distinct_loans(previous.where(is_open())).select(
        "id",
        F.year(month_date("issue_d")).alias("issue_year"),
        first_int("term").alias("term_months"),
        months_apart(month_date("issue_d"), F.lit(delivery_month)).alias("age"),
        money("out_prncp").alias("balance"),
    )
    early = F.coalesce(F.col("paid_off"), F.lit(False)) & (F.col("age") < F.col("term_months"))
    flows = opened.join(landed, "id", "left").groupBy("issue_year", "term_months").agg(
        F.count(F.lit(1)).alias("open_loans"),
        F.sum("balance").alias("open_balance"),
        F.count_if(early).alias("prepaid_loans"),
        F.sum(F.when(early, F.col("balance")).otherwise(F.lit(0).cast(MONEY))).alias("prepaid_balance"),
    )
    return flows.select(
        F.col("issue_year").cast("int").alias("issue_year"),
        F.col("term_months").cast("int").alias("term_months"),
        "open_loans",
        F.col("open_balance").cast("double").alias("open_balance"),
        "prepaid_loans",
        F.col("prepaid_balance").cast("double").alias("prepaid_balance"),
        ratio("prepaid_balance", "open_balance").alias("prepayment_rate"),
    )


def _transitions(rates: DataFrame) -> DataFrame:
    """Roll rates as one row: the states ``__s``, their matrix ``__p`` and opening balances ``__opening``.

    A state never seen as a source, or whose shares are all null, keeps its whole balance.
    """
    folded = rates.agg(
        F.array_sort(
            F.array_distinct(F.concat(F.collect_list("from_bucket"), F.collect_list("to_bucket")))
        ).alias("__states"),
        F.collect_list(
            F.struct(
                F.col("from_bucket").alias("src"),
                F.col("to_bucket").alias("dst"),
                F.col("balance_share").alias("p"),
                F.col("opening_balance").alias("balance"),
            )
        ).alias("__moves"),
    )
    states, moves = F.col("__states"), F.col("__moves")
    last = F.size(states) - 1

    def state(i: Column) -> Column:
        return F.element_at(states, i + 1)

    def is_active(a: Column) -> Column:
        return F.exists(moves, lambda m: (m["src"] == a) & m["p"].isNotNull())

    def prob(i: Column, j: Column) -> Column:
        a, b = state(i), state(j)
        observed = F.aggregate(
            F.filter(moves, lambda m: (m["src"] == a) & (m["dst"] == b)),
            F.lit(0.0),
            lambda acc, m: acc + F.coalesce(m["p"], F.lit(0.0)),
        )
        return F.when(is_active(a), observed).otherwise(F.when(i == j, F.lit(1.0)).otherwise(F.lit(0.0)))

    matrix = F.transform(F.sequence(F.lit(0), last), lambda i: F.transform(F.sequence(F.lit(0), last), lambda j: prob(i, j)))
    opening = F.transform(
        states,
        lambda a: F.aggregate(
            F.filter(moves, lambda m: m["src"] == a), F.lit(0.0), lambda acc, m: acc + F.coalesce(m["balance"], F.lit(0.0))
        ),
    )
    return folded.select(states.alias("__s"), matrix.alias("__p"), opening.alias("__opening"))


def roll_rate_projection(rates: DataFrame, horizon: int = 12) -> DataFrame:
    """Project the bucket mix of open balances by repeating the roll-rate matrix.

    ``rates`` is a roll-rate table, at most (number of buckets)^2 rows
    whatever the size of the book.  It is folded into one row holding the
    state list, the transition matrix and the opening mix, and the
    ``horizon`` matrix-vector products run as higher-order array functions
    inside that row: one job, no iteration on the driver, a plan of fixed
    size.  A state never seen as a source, or whose shares are all null,
    is absorbing: it keeps its whole balance.
    """
    with_matrix = _transitions(rates)
    states, last = F.col("__s"), F.size(F.col("__s")) - 1
    total = F.aggregate(F.col("__opening"), F.lit(0.0), lambda acc, x: acc + x)
    start = F.transform(F.col("__opening"), lambda x: F.coalesce(F.try_divide(x, total), F.lit(0.0)))
    p = F.col("__p")

    def step(v: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), last),
            lambda j: F.aggregate(
                F.sequence(F.lit(0), last),
                F.lit(0.0),
                lambda acc, i: acc + F.element_at(v, i + 1) * F.element_at(F.element_at(p, i + 1), j + 1),
            ),
        )

    path = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)),
        F.array(start),
        lambda acc, k: F.concat(acc, F.array(step(F.element_at(acc, -1)))),
    )
    months = with_matrix.select(F.col("__s").alias("__names"), F.posexplode(path).alias("__k", "__mix"))
    cells = months.select("__names", "__k", F.posexplode("__mix").alias("__i", "__share"))
    return cells.select(
        F.col("__k").cast("int").alias("month_index"),
        F.element_at(F.col("__names"), F.col("__i") + 1).alias("bucket"),
        F.col("__share").alias("balance_share"),
    )


def charge_off_chances(rates: DataFrame, months: int) -> DataFrame:
    """The share of a balance in each ``delinquency_bucket`` that is charged off after ``months`` of the same roll rates."""
    states, matrix, last = F.col("__s"), F.col("__p"), F.size("__s") - 1
    gone = F.transform(states, lambda state: F.when(state == schema.CHARGED_OFF, F.lit(1.0)).otherwise(F.lit(0.0)))

    def month_before(ahead: Column) -> Column:
        def weighed(moves: Column) -> Column:
            parts = F.zip_with(moves, ahead, lambda p, chance: p * chance)
            return F.aggregate(parts, F.lit(0.0), lambda acc, part: acc + part)

        return F.transform(matrix, weighed)

    chances = F.aggregate(F.sequence(F.lit(1), F.lit(months)), gone, lambda ahead, _: month_before(ahead))
    found = _transitions(rates).select(states, F.posexplode(chances).alias("at", "chance"))
    return found.select(F.element_at(states, F.col("at") + 1).alias("delinquency_bucket"), "chance")


def _with_total(rows: DataFrame, by: tuple[str, ...], scope: str, *sums: Column) -> DataFrame:
    """``sums`` over all rows and per group of the ``by`` columns, told apart by ``scope``."""
    if not by:
        return rows.groupBy(F.lit("total").alias("scope")).agg(*sums)
    agg = rows.groupingSets([[], list(by)], *by).agg(*sums, F.grouping(by[0]).alias("_total"))
    return agg.withColumn("scope", F.when(F.col("_total") == 1, F.lit("total")).otherwise(F.lit(scope)))


def recovery_rate(silver: DataFrame, by: tuple[str, ...] = ("grade",)) -> DataFrame:
    """Recoveries over unpaid funded principal of charged-off loans, total and per ``by`` group.

    ``scope`` is ``total`` or the names of the ``by`` columns.
    """
    exposure = money("funded_amnt") - money("total_rec_prncp")
    agg = _with_total(
        silver.where(is_charged_off()),
        by,
        "_".join(by),
        F.count(F.lit(1)).alias("charged_off_loans"),
        money_sum("recoveries").alias("recovered"),
        F.sum(exposure).alias("exposure"),
    )
    return agg.select(
        "scope",
        *by,
        "charged_off_loans",
        F.col("recovered").cast("double").alias("recoveries"),
        F.col("exposure").cast("double").alias("exposure"),
        ratio("recovered", "exposure").alias("recovery_rate"),
    )


def portfolio_at_risk(silver: DataFrame, by: tuple[str, ...] = ("addr_state",)) -> DataFrame:
    """Share of open principal more than 30 and 15 days late, total and per ``by`` group.

    ``scope`` is ``total`` or the names of the ``by`` columns, with ``state`` for ``addr_state``.
    """
    prncp = money("out_prncp")
    bucket = F.col("delinquency_bucket")
    agg = _with_total(
        silver.where(is_open()),
        by,
        "_".join("state" if name == "addr_state" else name for name in by),
        F.count(F.lit(1)).alias("open_loans"),
        F.sum(prncp).alias("open_principal"),
        F.sum(F.when(bucket.isin(*schema.PAR30_BUCKETS), prncp)).alias("late_30"),
        F.sum(F.when(bucket.isin(*schema.PAR15_BUCKETS), prncp)).alias("late_15"),
    )
    zero = F.lit(0).cast(MONEY)
    return agg.select(
        "scope",
        *by,
        "open_loans",
        F.col("open_principal").cast("double").alias("open_principal"),
        ratio(F.coalesce("late_30", zero), "open_principal").alias("par_30"),
        ratio(F.coalesce("late_15", zero), "open_principal").alias("par_15"),
    )


SEGMENT_SETS: list[tuple[str, list[str]]] = [
    ("grade", ["grade"]),
    ("grade_sub_grade", ["grade", "sub_grade"]),
    ("fico_band", ["fico_band"]),
    ("dti_band", ["dti_band"]),
    ("state", ["addr_state"]),
    ("total", []),
]
SEGMENT_COLUMNS = ["grade", "sub_grade", "fico_band", "dti_band", "addr_state"]


def risk_segments(silver: DataFrame, fico_width: float = 20.0, dti_width: float = 10.0) -> DataFrame:
    """Loans, volume and bad rate per segment, all sets in one grouping-sets pass."""
    banded = silver.select(
        "grade",
        "sub_grade",
        band("fico_range_low", fico_width).alias("fico_band"),
        band("dti", dti_width).alias("dti_band"),
        "addr_state",
        money("loan_amnt").alias("amount"),
        is_bad().alias("bad"),
    )
    agg = banded.groupingSets([cols for _, cols in SEGMENT_SETS], *SEGMENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("amount").alias("volume"),
        F.count_if(F.col("bad")).alias("bad_loans"),
        *[F.grouping(c).alias(f"g_{c}") for c in SEGMENT_COLUMNS],
    )
    label = None
    for name, cols in SEGMENT_SETS:
        cond = F.lit(True)
        for c in SEGMENT_COLUMNS:
            cond = cond & (F.col(f"g_{c}") == (0 if c in cols else 1))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return agg.select(
        label.alias("segment"),
        *SEGMENT_COLUMNS,
        "loans",
        F.col("volume").cast("double").alias("volume"),
        "bad_loans",
        ratio("bad_loans", "loans").alias("bad_rate"),
    )


def pricing_by_subgrade(silver: DataFrame) -> DataFrame:
    """Interest-rate pricing per sub-grade and issue year."""
    both = F.col("int_rate").isNotNull() & F.col("loan_amnt").isNotNull()
    return (
        silver.groupBy("sub_grade", F.year("issue_d_parsed").alias("issue_year"))
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.avg("int_rate").alias("avg_int_rate"),
            F.min("int_rate").alias("min_int_rate"),
            F.max("int_rate").alias("max_int_rate"),
            F.sum(F.when(both, F.col("int_rate") * F.col("loan_amnt"))).alias("rate_x_amount"),
            F.sum(F.when(both, F.col("loan_amnt"))).alias("amount"),
        )
        .select(
            "sub_grade",
            F.col("issue_year").cast("int").alias("issue_year"),
            "loans",
            "avg_int_rate",
            "min_int_rate",
            "max_int_rate",
            ratio("rate_x_amount", "amount").alias("weighted_int_rate"),
        )
    )


def exposure_by_state(silver: DataFrame) -> DataFrame:
    """Open principal per state with its share of the book and its rank."""
    agg = (
        silver.where(is_open())
        .groupBy("addr_state")
        .agg(F.count(F.lit(1)).alias("open_loans"), money_sum("out_prncp").alias("open_principal"))
    )
    # One row per state: both windows run over a few dozen rows.
    everything = Window.partitionBy()
    ranking = Window.orderBy(F.desc("open_principal"), F.asc_nulls_last("addr_state"))
    return agg.select(
        "addr_state",
        "open_loans",
        F.col("open_principal").cast("double").alias("open_principal"),
        ratio(F.col("open_principal"), F.sum("open_principal").over(everything)).alias("principal_share"),
        F.row_number().over(ranking).cast("int").alias("rank_no"),
    )


def net_loss_by_vintage(silver: DataFrame) -> DataFrame:
    """Charge-off loss, recoveries and net loss rate per origination year."""
    co = is_charged_off()
    loss = money("funded_amnt") - money("total_rec_prncp")
    agg = silver.groupBy(F.year("issue_d_parsed").alias("issue_year")).agg(
        F.count(F.lit(1)).alias("loans"),
        money_sum("funded_amnt").alias("funded"),
        F.count_if(co).alias("charged_off_loans"),
        F.sum(F.when(co, loss)).alias("gross_loss"),
        F.sum(F.when(co, money("recoveries"))).alias("recoveries"),
    )
    net = F.col("gross_loss") - F.col("recoveries")
    return agg.select(
        F.col("issue_year").cast("int").alias("issue_year"),
        "loans",
        F.col("funded").cast("double").alias("funded"),
        "charged_off_loans",
        F.col("gross_loss").cast("double").alias("gross_loss"),
        F.col("recoveries").cast("double").alias("recoveries"),
        net.cast("double").alias("net_loss"),
        ratio(net, F.col("funded")).alias("net_loss_rate"),
    )


def loss_given_default_by_grade(silver: DataFrame, later: DataFrame) -> DataFrame:
    """Net loss over exposure of charged-off loans, per grade and issue year.

    ``recovering_loans`` counts rows whose loan has higher recoveries in ``later``, the
    next delivery, which is folded to one row per loan before the join.
    """
    latest = later.groupBy("id").agg(F.max("recoveries").alias("later_recoveries"))
    agg = (
        silver.where(is_charged_off())
        .join(latest, "id", "left")
        .groupBy("grade", F.year("issue_d_parsed").alias("issue_year"))
        .agg(
            F.count(F.lit(1)).alias("charged_off_loans"),
            F.sum(money("funded_amnt") - money("total_rec_prncp")).alias("exposure"),
            money_sum("recoveries").alias("recoveries"),
            F.count_if(F.col("later_recoveries") > F.col("recoveries")).alias("recovering_loans"),
        )
    )
    net = F.col("exposure") - F.col("recoveries")
    return agg.select(
        "grade",
        F.col("issue_year").cast("int").alias("issue_year"),
        "charged_off_loans",
        F.col("exposure").cast("double").alias("exposure"),
        F.col("recoveries").cast("double").alias("recoveries"),
        net.cast("double").alias("net_loss"),
        ratio(net, "exposure").alias("loss_given_default"),
        "recovering_loans",
    )


def _last_states(silver: DataFrame) -> DataFrame:
    """One ``state`` per loan: its row of the latest payment month, ties to the larger amounts."""
    buckets = sorted({*schema.BUCKET_OF_STATUS.values(), schema.UNKNOWN_BUCKET}, reverse=True)
    last_by_name = F.array_position(F.array(*[F.lit(b) for b in buckets]), F.col("delinquency_bucket"))
    state = F.struct(
        "last_pymnt_d_parsed", "total_pymnt", "out_prncp", "installment", last_by_name.alias("tie"), "delinquency_bucket"
    )
    return silver.groupBy("id").agg(F.max(state).alias("state"))


def collection_efficiency(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Cash collected between two deliveries against installments due, per earlier bucket.

    ``paid_on_due`` counts at most the installment of each loan, so that prepayments do
    not hide missed installments.
    """
    opened = _last_states(previous).select("id", "state.*").where(is_open())
    later = _last_states(current).select("id", F.col("state.total_pymnt").alias("later_pymnt"))
    due = F.col("due")
    paid = F.col("paid")
    pairs = opened.join(later, "id").select(
        F.col("delinquency_bucket").alias("from_bucket"),
        money("installment").alias("due"),
        (money("later_pymnt") - money("total_pymnt")).alias("paid"),
    )
    measured = due.isNotNull() & paid.isNotNull()
    on_due = F.least(F.greatest(paid, F.lit(0)), due)

    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(measured, amount)), F.lit(0))

    agg = pairs.groupBy("from_bucket").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(measured).alias("measured_loans"),
        total(due).cast("double").alias("amount_due"),
        total(paid).cast("double").alias("amount_paid"),
        total(on_due).cast("double").alias("paid_on_due"),
    )
    return agg.withColumn("collection_rate", ratio("paid_on_due", "amount_due"))
