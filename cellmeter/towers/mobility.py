"""Subscriber mobility between towers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.keyed import aggregate
from cellmeter.operators.ordered import split_hot_keys, add_lagged_rows
from cellmeter.sources.workspace import checkpoint
from cellmeter.towers.sessions import MAX_GAP_SECONDS


def handover_flows(
    events: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Count handovers within ``max_gap_seconds`` per tower pair, and how many bounce back (ping-pong)."""

    def is_handover(origin: str, target: str) -> str:
        gap = f"unix_seconds({target}.event_ts) - unix_seconds({origin}.event_ts)"
        return f"{origin}.tower_id != {target}.tower_id AND {gap} <= {max_gap_seconds}"

    order_cols = ["event_ts", "tower_id"]
    tower_events = split_hot_keys(
        _select_tower_events(events), ["msisdn"], "event_ts"
    ).distinct()
    handovers = (
        add_lagged_rows(
            tower_events, ["msisdn"], order_cols, names=["previous", "earlier"]
        )
        .withColumn("current", F.struct(*order_cols))
        .filter(is_handover("previous", "current"))
    )
    # A return counts as a bounce of the subscriber's previous handover, which went the opposite way.
    is_return = f"earlier.tower_id = tower_id AND {is_handover('earlier', 'previous')}"
    edges = handovers.selectExpr(
        "msisdn",
        f"""stack(2, previous.tower_id, tower_id, false, true,
                     tower_id, previous.tower_id, true, {is_return})
            AS (from_tower, to_tower, is_bounce, counts)""",
    )
    flows = checkpoint(
        aggregate(
            edges.filter("counts"),
            ["from_tower", "to_tower"],
            moves="count_if(NOT is_bounce)",
            bounces="count_if(is_bounce)",
            subscribers="count(DISTINCT msisdn)",
        )
    )
    outbound_totals = aggregate(flows, ["from_tower"], leaving="sum(moves)")
    return flows.join(outbound_totals, "from_tower").selectExpr(
        *flows.columns, "moves / leaving AS share"
    )


def commute_matrix(events: DataFrame) -> DataFrame:
    """Count subscribers by their primary tower at night (20:00 to 06:00) and in weekday working hours.

    The primary tower is the one seen on the most distinct dates, so one busy day cannot dominate.
    """
    period_sql = """CASE
        WHEN hour(event_ts) >= 20 OR hour(event_ts) <= 5 THEN 'night'
        WHEN hour(event_ts) BETWEEN 9 AND 16 AND weekday(event_ts) < 5 THEN 'work'
    END"""
    date_counts = aggregate(
        _select_tower_events(events)
        .selectExpr("*", f"{period_sql} AS period")
        .filter("period IS NOT NULL"),
        ["msisdn", "period", "tower_id"],
        dates="count(DISTINCT date(event_ts))",
    )
    tower_exprs = {
        f"{period}_tower": f"min(IF(period = '{period}', struct(-dates, tower_id), NULL)).tower_id"
        for period in ("night", "work")
    }
    return aggregate(
        aggregate(date_counts, ["msisdn"], **tower_exprs),
        list(tower_exprs),
        subscribers="count(*)",
    )


def _select_tower_events(events: DataFrame) -> DataFrame:
    valid_events = events.filter(
        "msisdn != '' AND event_ts IS NOT NULL AND tower_id IS NOT NULL"
    )
    return valid_events.select("msisdn", "event_ts", "tower_id")
