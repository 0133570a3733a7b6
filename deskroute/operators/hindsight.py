"""Point-in-time evaluation of historical assignments, using only the data available when each was made."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    least,
    lit,
    min_by,
    row_number,
    struct,
    trunc,
    when,
    zeroifnull,
)

from deskroute.functions.values import seconds_between
from deskroute.labels import is_urgent
from deskroute.operators.profiles import build_profiles_from_counts
from deskroute.operators.running import running_totals
from deskroute.operators.scoring import (
    DEFAULT_RULE,
    ScoringRule,
    with_score,
    with_team_average,
)
from deskroute.operators.skew import salted_lookup

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_STRETCH = 6 * _SECONDS_PER_HOUR
# Sentinel duration: exceeds any valid timestamp range, with no risk of overflow.
_FOREVER_SECONDS = 1e15
# Maximum number of tasks per team to sort in a single window partition.
_TASKS_PER_WINDOW = 200_000

_AUDITED = ("task_id", "team", "assignee", "priority")
_BACKLOGS = ("open_tasks", "team_open_tasks", "agents")


def backtest(tasks: DataFrame, rule: ScoringRule = DEFAULT_RULE) -> DataFrame:
    """Evaluate how profiles built from prior months rank the actual assignees, per team and ``created_at`` month.

    Tasks are pre-aggregated to counts, so the cost scales with the number of agents and months rather than tasks.
    """
    month = trunc(col("created_at").cast("date"), "month").alias("month_start")
    counts = tasks.groupBy(
        "team", month, "assignee", "category", is_urgent("priority").alias("urgent")
    ).count()
    months = counts.select("team", "month_start").distinct()
    # Use (team, month) as the team key so that each month is profiled and scored independently.
    team_month_key = struct("team", "month_start").alias("team")
    history = (
        counts.withColumnRenamed("month_start", "earlier")
        .join(months, "team")
        .filter("earlier < month_start")
    )
    grouped_history = history.groupBy(
        team_month_key, col("assignee").alias("agent"), "category"
    )
    profiles = with_team_average(
        build_profiles_from_counts(
            grouped_history.agg(F.sum("count").alias("category_tasks"))
        )
    )

    case_keys = ["team", "assignee", "category", "urgent", "count"]
    scored = with_score(
        counts.withColumn("team", team_month_key).join(profiles, "team"), rule
    )
    ranked = scored.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(*case_keys).orderBy(desc("score"), "agent")
        ),
    )
    is_actual_assignee = col("agent") == col("assignee")
    count = col("count")
    case_metrics = ranked.groupBy(*case_keys).agg(
        F.count("*").alias("agents"),
        F.max(when(is_actual_assignee, col("rank"))).alias("real_rank"),
        F.max(when(is_actual_assignee, col("affinity"))).alias("real_affinity"),
        min_by("affinity", "rank").alias("best_affinity"),
    )

    def count_tasks_if(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    def weighted_mean(value: Column) -> Column:
        return F.sum(count * coalesce(value, lit(0.0))) / F.sum(count)

    return case_metrics.groupBy("team.team", "team.month_start").agg(
        F.max("agents").alias("agents"),
        F.sum(count).alias("task_count"),
        count_tasks_if(col("real_rank") == 1).alias("matched_tasks"),
        count_tasks_if(col("real_rank").isNull()).alias("newcomer_tasks"),
        weighted_mean(1 / col("real_rank")).alias("mean_reciprocal_rank"),
        weighted_mean(col("real_affinity")).alias("actual_affinity"),
        weighted_mean(col("best_affinity")).alias("recommended_affinity"),
    )


def _with_backlogs_by_team(tasks: DataFrame) -> DataFrame:
    """Add the backlog columns in a single shuffle by sorting each team's create and close events together."""
    second = col("second")
    duration = col("lasts")
    delta = col("change")
    # Within the same second, close events sort before create events.
    created = tasks.select(
        *_AUDITED,
        (2 * second + 1).alias("moment"),
        (duration > 0).cast("int").alias("change"),
    )
    closed = tasks.filter((duration > 0) & (duration < _FOREVER_SECONDS)).select(
        "team",
        "assignee",
        (2 * (second + duration)).alias("moment"),
        lit(-1).alias("change"),
    )
    team_window, agent_window = (
        Window.partitionBy(*keys).orderBy("moment")
        for keys in (["team"], ["team", "assignee"])
    )

    def count_open_tasks(window: WindowSpec) -> Column:
        return zeroifnull(
            F.sum(delta).over(window.rangeBetween(Window.unboundedPreceding, -1))
        )

    events = created.unionByName(closed, allowMissingColumns=True).repartition("team")
    events = events.withColumns(
        {
            "open_tasks": count_open_tasks(agent_window),
            "arrives": row_number().over(agent_window) == 1,
        }
    )
    events = events.withColumns(
        {
            "team_open_tasks": count_open_tasks(team_window),
            "agents": count_if("arrives").over(team_window),
        }
    )
    return events.filter(delta >= 0).select(*_AUDITED, *_BACKLOGS)


def _with_backlogs_by_time_range(tasks: DataFrame) -> DataFrame:
    """Like ``_with_backlogs_by_team``, but partition by time range to handle any team size, using several shuffles."""
    second = col("second")

    def build_event(event_time: Column, delta: int) -> Column:
        return struct(event_time.alias("second"), lit(delta).alias("open_tasks"))

    # A task counts as open from the second after its creation; the zero delta emits a total at the creation time itself.
    open_time = when(col("lasts") > 0, second + 1)
    close_time = when(col("lasts") > 0, second + col("lasts"))
    events = inline(
        array(
            build_event(second, 0),
            build_event(open_time, 1),
            build_event(close_time, -1),
        )
    )
    deltas = tasks.select("team", "assignee", events).filter(
        second < _FOREVER_SECONDS / 2
    )
    first_assignments = tasks.groupBy("team", "assignee").agg(
        F.min(second).alias("second"), lit(1).alias("agents")
    )
    team_deltas = deltas.unionByName(
        first_assignments, allowMissingColumns=True
    ).fillna(0, ["open_tasks", "agents"])

    agent_totals = running_totals(
        deltas, ["team", "assignee"], "second", ["open_tasks"], _SECONDS_PER_STRETCH
    )
    team_totals = running_totals(
        team_deltas, ["team"], "second", ["open_tasks", "agents"], _SECONDS_PER_STRETCH
    )
    team_totals = team_totals.withColumnRenamed("open_tasks", "team_open_tasks")
    backlogs = agent_totals.join(team_totals, ["team", "second"])
    return salted_lookup(
        tasks, backlogs, ["team", "assignee", "second"], "task_id"
    ).select(*_AUDITED, *_BACKLOGS)


def audit_overload(tasks: DataFrame, rule: ScoringRule = DEFAULT_RULE) -> DataFrame:
    """Return each task's assignee and team backlogs as of ``created_at``, and whether the assignee was overloaded.

    Backlogs are running totals of open and close events, which avoids a self-join. Only very large teams are
    partitioned by time range. Tasks with a null team have null backlogs. The input is scanned multiple times.
    """
    hours = col("resolution_hours")
    team = col("team")
    duration = when(hours <= 0, 0).otherwise(
        F.round(least(hours * _SECONDS_PER_HOUR, lit(_FOREVER_SECONDS)))
    )
    epoch_seconds = seconds_between(
        lit("1970-01-01").cast("timestamp_ntz"), col("created_at")
    )
    tasks = tasks.withColumns({"second": epoch_seconds, "lasts": duration.cast("long")})

    skewed_teams = (
        tasks.groupBy(team)
        .count()
        .filter((col("count") > _TASKS_PER_WINDOW) | team.isNull())
        .collect()
    )
    is_skewed = team.isNull() | team.isin(
        [row.team for row in skewed_teams if row.team is not None]
    )
    backlogs = _with_backlogs_by_team(tasks.filter(~is_skewed))
    if skewed_teams:
        backlogs = backlogs.unionByName(
            _with_backlogs_by_time_range(tasks.filter(is_skewed))
        )
    overloaded = (
        col("open_tasks")
        > col("team_open_tasks") / col("agents") * rule.overload_threshold
    )
    return backlogs.withColumns(
        {
            "overloaded": overloaded,
            "urgent_to_overloaded": overloaded & is_urgent("priority"),
        }
    )
