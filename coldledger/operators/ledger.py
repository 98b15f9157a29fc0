"""Stock-ledger roll-forward: opening, inward, outward and closing balance per day.

A *combo* is one (item, depositor, location, storage type). Billing needs one row per
combo and day of the report window; its balance is the prior balance (everything
posted before the window) plus the running sum of daily net movement.

Instead of crossing every combo with every day and joining daily movement back on
(several shuffles of a combos x days relation), the ledger is aggregated once per
combo and *event day*, where every day before the window collapses into a single
"day before" bucket that carries the prior balance. One window pass over those rows
(at most window-days + 1 rows per combo, however hot the combo is) gives the balance
after each event and the next event day; each event row then expands into the days
it covers with ``explode(sequence(...))``. The only data-sized shuffle is the
aggregation, which pre-aggregates map-side, so a hot depositor or item never lands in
one task as raw rows.

Equality semantics of the billing logic are kept exactly: movement and prior balance
are matched to a combo by plain ``=``, so a combo with a NULL key gets zero movement
and zero prior balance on every day, while grouping (combos, running sums) treats
NULLs as equal.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldledger.operators.joins import BROADCAST_LIMIT_BYTES, broadcast_if_small, estimated_bytes, input_bytes, list_codes
from coldledger.plans.params import ReportWindow

KEYS = ["ItemNo", "CustomerNo", "LocationCode", "StorageType"]

SUM_QTY = T.DecimalType(28, 4)
BALANCE = T.DecimalType(38, 4)

_ONE_DAY = dt.timedelta(days=1)


def _ts(day: dt.date) -> F.Column:
    """Midnight of ``day`` as a timestamp without zone, comparable with posting_date."""
    return F.lit(dt.datetime(day.year, day.month, day.day))


# Stored bytes of the ledger whose entries one task groups; they take several times as much unpacked.
ENTRY_BYTES_A_TASK = 16 << 20


def partitions_for(ledger: DataFrame) -> int:
    """How many tasks should group the entries of ``ledger``, by the size of its files; 0 if it isn't known."""
    size = input_bytes(ledger)
    return 0 if size >= 1 << 60 else -(-size // ENTRY_BYTES_A_TASK)


def unique_entries(ledger: DataFrame, columns: list[str], wanted: F.Column | None = None) -> DataFrame:
    """Ledger rows with each entry_no once: the first delivered copy (smallest extracted_at).

    A re-delivered entry normally repeats every column, but a later copy may differ;
    the first copy is the entry's value. Rows equal in entry_no and extracted_at are
    exact copies, so ties do not matter. The aggregation combines map-side, so
    repeats collapse before the shuffle on entry_no. A ledger too large for the session's
    number of shuffle partitions is dealt over more. Filters on any column must be
    applied after this step (a later copy must not stand in for a filtered-out first
    one); a ledger already cleaned by ingest skips it and keeps pushdown.

    ``wanted`` does such a filter at once: of copies for which it isn't true only the time is
    shuffled, and entries whose first copy is one of them are left out.
    """
    cols = [c for c in columns if c not in ("entry_no", "extracted_at")]
    values = F.struct(*[F.col(c) for c in cols])
    rows = ledger.select("entry_no", "extracted_at", (values if wanted is None else F.when(wanted, values)).alias("_values"))
    parts = partitions_for(ledger)
    if parts > int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(parts, "entry_no")
    first = rows.groupBy("entry_no").agg(F.min_by("_values", "extracted_at").alias("_first"))
    if wanted is not None:
        first = first.where(F.col("_first").isNotNull())
    return first.select("entry_no", *[F.col(f"_first.{c}").alias(c) for c in cols])


def unique_by_repeats(ledger: DataFrame, columns: list[str], repeated: DataFrame) -> DataFrame:
    """As :func:`unique_entries`, given the entry numbers that occur more than once (``repeated``, small).

    All other rows pass through as they are; only copies of repeated entries are shuffled.
    """
    once = ledger.join(F.broadcast(repeated), "entry_no", "left_anti")
    copies = ledger.join(F.broadcast(repeated), "entry_no", "left_semi")
    first = unique_entries(copies, columns)
    return once.select(*first.columns).unionByName(first)


def qualifying_entries(
    ledger: DataFrame,
    items: DataFrame,
    lists: DataFrame,
    list_name: str,
    date_to: dt.date,
    deduplicated: bool = False,
    raw_between: bool = False,
    collation: str | None = None,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Entries the billing roll-forward uses.

    Depositor on the allow-list ``list_name`` (exact match), item with an open item
    card (blocked = 0; unknown and blocked items are left out), posted on or before
    ``date_to``. Columns: entry_no, the four combo keys, TxnDay (posting day),
    quantity and those named in ``also``.

    By default the last day counts whole (its posting day is compared). With
    ``raw_between`` the posting timestamp is compared with midnight of ``date_to``,
    so movements later on the last day are left out, as a raw date-time BETWEEN does.

    Codes match exactly by default. ``collation`` (a Spark collation such as
    ``UTF8_LCASE`` or ``UTF8_LCASE_RTRIM``) matches depositor and item codes the way a
    case- or trailing-blank-insensitive source database compares them.
    """
    allow = list_codes(lists, list_name, "_allowed")
    open_items = items.where(F.col("blocked") == 0).select(F.col("item_no").alias("_open_item")).distinct()
    cols = ["item_no", "customer_no", "location_code", "storage_type", "posting_date", "quantity", *also]

    def key(c: F.Column) -> F.Column:
        return F.collate(c, collation) if collation else c

    allow = allow.select(key(F.col("_allowed")).alias("_allowed"))
    open_items = broadcast_if_small(open_items.select(key(F.col("_open_item")).alias("_open_item")))
    listed = key(F.col("customer_no")) == F.col("_allowed")
    if deduplicated or estimated_bytes(allow) > BROADCAST_LIMIT_BYTES:
        rows = ledger.select("entry_no", *cols) if deduplicated else unique_entries(ledger, cols)
        rows = rows.join(broadcast_if_small(allow), listed, "left_semi")
    else:
        # Few depositors are on a list: what others moved needn't be shuffled to find first copies.
        marked = ledger.join(F.broadcast(allow.distinct() if collation else allow), listed, "left")
        rows = unique_entries(marked, cols, F.col("_allowed").isNotNull())
    rows = rows.where(
        F.col("posting_date") <= _ts(date_to) if raw_between else F.col("posting_date") < _ts(date_to + _ONE_DAY)
    ).join(open_items, key(F.col("item_no")) == F.col("_open_item"), "left_semi")
    return rows.select(
        "entry_no",
        F.col("item_no").alias("ItemNo"),
        F.col("customer_no").alias("CustomerNo"),
        F.col("location_code").alias("LocationCode"),
        F.col("storage_type").alias("StorageType"),
        F.to_date("posting_date").alias("TxnDay"),
        "quantity",
        *also,
    )


def _movement_sums(q: F.Column) -> list[F.Column]:
    zero = F.lit(0)
    return [
        F.sum(F.when(q > 0, q).otherwise(zero)).cast(SUM_QTY).alias("InQty"),
        F.sum(F.when(q < 0, -q).otherwise(zero)).cast(SUM_QTY).alias("OutQty"),
        F.sum(q).cast(SUM_QTY).alias("NetQty"),
    ]


# Quantities have four decimals. The roll-forward adds them as whole numbers of
# 1/10000 units in 64-bit integers: exact, fixed-width (hash aggregation, no
# BigDecimal), and with ANSI arithmetic an overflow fails the job instead of
# wrapping. Results are turned back into exact decimals at the end.
QTY_SCALE = 4
_UNIT = 10**QTY_SCALE


def to_units(q: F.Column) -> F.Column:
    return (q * F.lit(_UNIT)).cast("bigint")


def from_units(u: F.Column, dtype: T.DecimalType) -> F.Column:
    return (u.cast(T.DecimalType(38, 0)) * F.lit(Decimal(1) / _UNIT)).cast(dtype)


# ------------------------------------------------------------ billing days ---


def on_calendar(window: ReportWindow, calendar: DataFrame, day_col: str = "cal_date") -> ReportWindow:
    """``window`` billed only on the days that ``calendar`` holds, each once however often it is entered.

    Stock that moves on another day is billed from the next billing day on, so a gap in the
    calendar loses no movement. Brings at most one date per window day to the driver.
    """
    day = F.col(day_col)
    held = calendar.where(day.between(F.lit(window.date_from), F.lit(window.date_to))).select(day).distinct()
    return ReportWindow(window.date_from, window.date_to, tuple(r[0] for r in held.collect()))


def _days_before(window: ReportWindow, day: F.Column) -> F.Column:
    """How many billing days of the window lie before ``day`` (a day of the window or the one after it)."""
    held, counts = set(window.billing_days), [0]
    for k in range(window.days):
        counts.append(counts[-1] + (window.date_from + k * _ONE_DAY in held))
    return F.element_at(F.expr(f"array({','.join(map(str, counts))})"), F.datediff(day, F.lit(window.date_from)) + 1)


def _date_array(days: tuple[dt.date | None, ...]) -> F.Column:
    return F.expr(f"array({','.join(f'DATE {day.isoformat()!r}' if day else 'NULL' for day in days)})").cast("array<date>")


def count_days(window: ReportWindow, start: F.Column, end: F.Column) -> F.Column:
    """Number of billing days from ``start`` to ``end``, both within the window (``end`` may be the day before)."""
    if window.billing_days is None:
        return F.datediff(end, start) + 1
    return _days_before(window, F.date_add(end, 1)) - _days_before(window, start)


def list_days(window: ReportWindow, start: F.Column, end: F.Column) -> F.Column:
    """The billing days from ``start`` to ``end`` as an array; empty if ``end`` is null or earlier."""
    none = F.array().cast("array<date>")
    if window.billing_days is None:
        return F.when(start <= end, F.sequence(start, end)).otherwise(none)
    if not window.billing_days:
        return none
    held = F.slice(_date_array(window.billing_days), _days_before(window, start) + 1, count_days(window, start, end))
    return F.when(start <= end, held).otherwise(none)


def on_billing_days(entries: DataFrame, window: ReportWindow) -> DataFrame:
    """Entries up to the window's end, those of the window moved to the billing day they count on.

    What moves after the last billing day is left to the next window's prior balance.
    """
    rows = entries.where(F.col("TxnDay") <= F.lit(window.date_to))
    if window.billing_days is None:
        return rows
    day, inside = F.col("TxnDay"), F.col("TxnDay") >= F.lit(window.date_from)
    following = F.get(_date_array((*window.billing_days, None)), _days_before(window, day))
    return rows.withColumn("TxnDay", F.when(inside, following).otherwise(day)).where(F.col("TxnDay").isNotNull())


def prior_balance(entries: DataFrame, window: ReportWindow) -> DataFrame:
    """Summed quantity per combo of entries posted before the first window day."""
    return (
        entries.where(F.col("TxnDay") < F.lit(window.date_from))
        .groupBy(*KEYS)
        .agg(F.sum("quantity").cast(SUM_QTY).alias("PriorBalance"))
    )


def daily_movement(entries: DataFrame, window: ReportWindow) -> DataFrame:
    """Inward, outward and net quantity per combo and posting day inside the window."""
    return (
        on_billing_days(entries, window)
        .where(F.col("TxnDay") >= F.lit(window.date_from))
        .groupBy(*KEYS, F.col("TxnDay").alias("TxnDate"))
        .agg(*_movement_sums(F.col("quantity")))
    )


def combos(entries: DataFrame, window: ReportWindow) -> DataFrame:
    """Every combo with a prior balance or movement in the window (NULLs equal)."""
    return on_billing_days(entries, window).select(*KEYS).distinct()


def _any_key_null() -> F.Column:
    cond = F.lit(False)
    for k in KEYS:
        cond = cond | F.col(k).isNull()
    return cond


def _event_rows(entries: DataFrame, window: ReportWindow, all_combos: bool) -> DataFrame:
    """One row per combo and event day; days before the window share one bucket.

    Amounts (i, o, n: inward, outward, net) are in 1/10000 units.
    """
    day_before = window.date_from - _ONE_DAY
    src = on_billing_days(entries, window)
    if not all_combos:
        # Combos with a NULL key never receive movement or prior balance.
        src = src.where(~_any_key_null())
    q = to_units(F.col("quantity"))
    zero = F.lit(0).cast("bigint")
    agg = src.groupBy(*KEYS, F.greatest(F.col("TxnDay"), F.lit(day_before)).alias("EventDay")).agg(
        F.sum(F.when(q > 0, q).otherwise(zero)).alias("i"),
        F.sum(F.when(q < 0, -q).otherwise(zero)).alias("o"),
        F.sum(q).alias("n"),
    )
    if all_combos:
        agg = agg.select(
            *KEYS, "EventDay", *[F.when(_any_key_null(), zero).otherwise(F.col(c)).alias(c) for c in ("i", "o", "n")]
        )
    return agg


def _balances(
    entries: DataFrame, window: ReportWindow, all_days: bool, enrich: Callable[[DataFrame], DataFrame] | None
) -> tuple[DataFrame, list[str]]:
    """Per combo and event day: movement, the balance after it and the next event day; and what ``enrich`` added."""
    d_from, d_to = window.date_from, window.date_to
    # Segment rows are few (at most window days + 1 per combo) but each expands into
    # up to a window of days after the shuffle, so they are spread over the full
    # shuffle width by combo; adaptive execution would otherwise coalesce this small
    # shuffle into a few tasks that then do all the expanding. The window below
    # reuses this partitioning.
    width = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = _event_rows(entries, window, all_combos=all_days).repartition(width, *KEYS)

    by_combo = Window.partitionBy(*KEYS).orderBy("EventDay")
    running = by_combo.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.col("n")
    seg = events.select(
        *KEYS,
        "EventDay",
        "i",
        "o",
        "n",
        F.sum(n).over(running).alias("bal"),
        # The prior bucket, when present, is the first row of its combo.
        F.coalesce(F.sum(F.when(F.col("EventDay") < F.lit(d_from), n)).over(running), F.lit(0)).alias("prior"),
        F.coalesce(F.lead("EventDay").over(by_combo), F.lit(d_to + _ONE_DAY)).alias("NextDay"),
        F.lag("EventDay").over(by_combo).alias("PrevDay"),
    )
    if enrich is None:
        return seg, []
    enriched = enrich(seg)
    return enriched, [c for c in enriched.columns if c not in seg.columns]


def roll_forward(
    entries: DataFrame,
    window: ReportWindow,
    all_days: bool = False,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Daily balances per combo.

    Columns: the four keys, TxnDate, InQty, OutQty, NetQty, PriorBalance, CumNet,
    Opening, Closing. With ``all_days=True`` every combo (NULL keys included) gets
    every window day, as the spine defines it. Otherwise only rows that can carry
    stock are produced: days before a combo's first movement and days on which the
    balance is zero and nothing moved are skipped (their opening and inward are 0,
    so billing suppresses them anyway), and combos with NULL keys are left out.

    ``enrich`` may add columns (dimension lookups) to the per-event rows before they
    expand into days, so lookups join a few rows per combo rather than every day.
    """
    d_from = window.date_from
    seg, extra = _balances(entries, window, all_days, enrich)
    n = F.col("n")
    event_day = F.col("EventDay")
    last_day = F.date_sub(F.col("NextDay"), 1)
    bal = F.col("bal")
    if all_days:
        start = F.when(F.col("PrevDay").isNull(), F.lit(d_from)).otherwise(event_day)
        end = last_day
    else:
        # The event day is billed unless Opening + In = 0 there; the days after it
        # up to the next event are billed only while the balance is not zero.
        keep_event = (event_day >= F.lit(d_from)) & (bal - n + F.col("i") != 0)
        start = F.when(keep_event, event_day).otherwise(F.greatest(F.date_add(event_day, 1), F.lit(d_from)))
        end = F.when(bal != 0, last_day).when(keep_event, event_day)
    days = list_days(window, start, end)

    # Every per-day value is one of a few per-segment constants, so the exact
    # decimals are made once per segment, before the rows multiply.
    dec = seg.select(
        *KEYS,
        "EventDay",
        days.alias("_days"),
        from_units(F.col("i"), SUM_QTY).alias("_in"),
        from_units(F.col("o"), SUM_QTY).alias("_out"),
        from_units(n, SUM_QTY).alias("_net"),
        from_units(F.col("prior"), SUM_QTY).alias("PriorBalance"),
        from_units(bal - F.col("prior"), BALANCE).alias("_cum"),
        from_units(bal - n, BALANCE).alias("_open"),
        from_units(bal, BALANCE).alias("_bal"),
        *[F.col(f"`{c}`") for c in extra],
    )
    day = F.col("TxnDate")
    is_event = day == F.col("EventDay")
    before = day < F.col("EventDay")
    zero = F.lit(0).cast(SUM_QTY)
    zero_bal = F.lit(0).cast(BALANCE)
    return dec.select("*", F.explode("_days").alias("TxnDate")).select(
        *KEYS,
        "TxnDate",
        F.when(is_event, F.col("_in")).otherwise(zero).alias("InQty"),
        F.when(is_event, F.col("_out")).otherwise(zero).alias("OutQty"),
        F.when(is_event, F.col("_net")).otherwise(zero).alias("NetQty"),
        "PriorBalance",
        F.when(before, zero_bal).otherwise(F.col("_cum")).alias("CumNet"),
        F.when(before, zero_bal).when(is_event, F.col("_open")).otherwise(F.col("_bal")).alias("Opening"),
        F.when(before, zero_bal).otherwise(F.col("_bal")).alias("Closing"),
        *[F.col(f"`{c}`") for c in extra],
    )


def roll_stretches(
    entries: DataFrame, window: ReportWindow, enrich: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """The rows of :func:`roll_forward` with all days of a month on which a combo's balance stands still in one.

    Columns: the four keys, ``TxnDates`` (the days, ascending), InQty, OutQty, Opening, Closing and
    what ``enrich`` adds. Exploding ``TxnDates`` gives a row for each billed day.
    """
    seg, extra = _balances(entries, window, False, enrich)
    event_day, bal, before = F.col("EventDay"), F.col("bal"), F.col("bal") - F.col("n")
    start, last = F.greatest(F.date_add(event_day, 1), F.lit(window.date_from)), F.date_sub("NextDay", 1)
    none = F.array().cast("array<date>")
    # The event day, if billed, is a row of its own, without a month.
    moved = (event_day >= F.lit(window.date_from)) & (before + F.col("i") != 0)
    own = F.when(moved, F.array(F.lit(None).cast("date"))).otherwise(none)
    months = F.when((bal != 0) & (start <= last), F.sequence(F.trunc(start, "month"), last, F.expr("interval 1 month")))
    parts = seg.select("*", F.explode(F.concat(own, F.coalesce(months, none))).alias("_month"))
    is_event = F.col("_month").isNull()
    still = list_days(window, F.greatest(start, "_month"), F.least(last, F.last_day("_month")))
    zero = F.lit(0).cast("bigint")
    return parts.select(
        *KEYS,
        F.when(is_event, F.array(event_day)).otherwise(still).alias("TxnDates"),
        from_units(F.when(is_event, F.col("i")).otherwise(zero), SUM_QTY).alias("InQty"),
        from_units(F.when(is_event, F.col("o")).otherwise(zero), SUM_QTY).alias("OutQty"),
        from_units(F.when(is_event, before).otherwise(bal), BALANCE).alias("Opening"),
        from_units(bal, BALANCE).alias("Closing"),
        *[F.col(f"`{c}`") for c in extra],
    ).where(F.size("TxnDates") > 0)


def billed_stretches(entries: DataFrame, window: ReportWindow) -> DataFrame:
    """The billed days of each combo as stretches of equal balance, without a row per day.

    Per combo and event day: ``moved`` says whether the event day itself is billed, with ``i`` and
    ``o`` moving in and out; ``n_days`` billing days from ``start`` to ``end`` follow on which ``bal``
    stands still. Stretches without a billed day are left out. Amounts are in 1/10000 units.
    """
    by_combo = Window.partitionBy(*KEYS).orderBy("EventDay")
    rows = _event_rows(entries, window, all_combos=False).select(
        "*",
        F.sum("n").over(by_combo.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("bal"),
        F.greatest(F.date_add("EventDay", 1), F.lit(window.date_from)).alias("start"),
        F.date_sub(F.coalesce(F.lead("EventDay").over(by_combo), F.lit(window.date_to + _ONE_DAY)), 1).alias("end"),
    )
    moved = (F.col("EventDay") >= F.lit(window.date_from)) & (F.col("bal") - F.col("n") + F.col("i") != 0)
    n_days = F.when(F.col("bal") != 0, count_days(window, F.col("start"), F.col("end"))).otherwise(0)
    return rows.withColumn("moved", moved).withColumn("n_days", n_days).where("moved OR n_days > 0")


def monthly_balances(entries: DataFrame, window: ReportWindow) -> DataFrame:
    """Per combo and calendar month of the window: opening, inward, outward, closing, peak, stock-days.

    The same figures as adding up :func:`running` by month, without its daily rows: the balance
    stands still between two event days, so each such stretch is cut into months, not days.
    Opening is that of the month's first window day, closing that of its last; peak is the largest
    daily closing and stock-days their sum. Months in which a combo has neither opening stock nor
    movement are left out, and so are combos with a NULL key.
    """
    d_from, d_to = F.lit(window.date_from), F.lit(window.date_to + _ONE_DAY)
    by_combo = Window.partitionBy(*KEYS).orderBy("EventDay")
    stretches = _event_rows(entries, window, all_combos=False).select(
        "*",
        F.sum("n").over(by_combo.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("bal"),
        F.greatest("EventDay", d_from).alias("start"),
        F.date_sub(F.coalesce(F.lead("EventDay").over(by_combo), d_to), 1).alias("end"),
        F.lag("EventDay").over(by_combo).isNull().alias("is_first"),
    )
    months = F.sequence(F.trunc("start", "month"), F.col("end"), F.expr("interval 1 month"))
    parts = stretches.where(F.col("start") <= F.col("end")).select("*", F.explode(months).alias("Month"))
    parts = parts.withColumn("first_day", F.greatest("start", "Month"))
    n_days = count_days(window, F.col("first_day"), F.least("end", F.last_day("Month")))
    parts = parts.withColumn("n_days", n_days).where("n_days > 0")
    zero = F.lit(0).cast("bigint")
    moves = F.col("first_day") == F.col("EventDay")
    # A combo that starts within a month held nothing on the days before.
    days_before = count_days(window, F.greatest(F.col("Month"), d_from), F.date_sub("first_day", 1))
    empty_before = F.col("is_first") & moves & (days_before > 0)
    sums = parts.groupBy(*KEYS, "Month").agg(
        F.min_by(F.when(moves, F.col("bal") - F.col("n")).otherwise(F.col("bal")), "first_day").alias("Opening"),
        F.sum(F.when(moves, F.col("i")).otherwise(zero)).alias("InQty"),
        F.sum(F.when(moves, F.col("o")).otherwise(zero)).alias("OutQty"),
        F.max_by("bal", "first_day").alias("Closing"),
        F.max(F.when(empty_before, F.greatest(F.col("bal"), zero)).otherwise(F.col("bal"))).alias("Peak"),
        F.sum(F.col("bal") * F.col("n_days")).alias("StockDays"),
    )
    amounts = ["Opening", "InQty", "OutQty", "Closing", "Peak", "StockDays"]
    return sums.where("Opening != 0 OR InQty != 0 OR OutQty != 0").select(
        *KEYS, "Month", *[from_units(F.col(c), BALANCE).alias(c) for c in amounts]
    )


def spine(entries: DataFrame, window: ReportWindow) -> DataFrame:
    """Every combo crossed with every window day, with that day's movement or zeros."""
    return roll_forward(entries, window, all_days=True).select(*KEYS, "TxnDate", "InQty", "OutQty", "NetQty")


def running(entries: DataFrame, window: ReportWindow) -> DataFrame:
    """Spine plus prior balance, running net, opening and closing per day."""
    return roll_forward(entries, window, all_days=True)
