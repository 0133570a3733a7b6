"""Synthetic tasks for experiments and load tests: learnable but noisy, and deterministic given task id and seed."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    get,
    left,
    lit,
    log1p,
    lower,
    nullif,
    printf,
    size,
    substr,
    when,
)

from deskroute.functions.draws import (
    DEFAULT_SEED,
    uniform_to_index,
    uniform_to_choice,
    uniform,
)
from deskroute.functions.lookup import map_lookup
from deskroute.functions.text import derive_title
from deskroute.labels import CATEGORIES, PRIORITIES

# Percentage of each category's tasks with Low, Medium, High and Urgent priority.
PRIORITY_WEIGHTS = {
    "Backend": (15, 35, 35, 15),
    "Bug": (10, 25, 40, 25),
    "DevOps": (10, 25, 35, 30),
    "Documentation": (50, 35, 10, 5),
    "Feature Request": (30, 45, 20, 5),
    "Testing": (20, 40, 30, 10),
    "UI/UX": (25, 45, 25, 5),
}

# Label noise: the fraction of mislabeled tasks and the incorrect categories they can receive.
MISLABEL_RATE = 0.08
MISLABEL_TARGETS = {
    "Backend": ("Bug", "DevOps"),
    "Bug": ("Testing",),
    "DevOps": ("Backend", "Testing"),
    "Documentation": ("Feature Request",),
    "Feature Request": ("UI/UX",),
    "Testing": ("Bug", "DevOps"),
    "UI/UX": ("Feature Request",),
}

# Creation date range, SLA days per priority and the jitter added to deadlines.
START_DATE = date(2025, 1, 1)
DATE_RANGE_DAYS = 301
SLA_DAYS = {"Low": 20, "Medium": 10, "High": 5, "Urgent": 2}
DAYS_JITTER = range(-1, 4)

# Estimated hours follow a gamma distribution with this shape and scale.
HOURS_SHAPE, HOURS_SCALE = 2, 3.0

# Fraction of tasks whose description may be prefixed with a priority hint.
PRIORITY_HINT_RATE = 0.7

# Synthetic vocabulary. Templates take a product area (1), scenario (2) and action phrase (3), shared by all categories.
AGENTS = ("alder", "birch", "cedar", "hazel", "larch", "rowan")
PRODUCT_AREAS = (
    "billing",
    "calendar",
    "catalogue",
    "inbox",
    "invoice",
    "shipping",
    "timesheet",
)
SCENARIOS = (
    "a bulk import",
    "month-end closing",
    "a password reset",
    "the morning rush",
    "offline use",
    "an upgrade",
)
ACTION_PHRASES = (
    "Follow up on",
    "Look into",
    "Revisit",
    "Sort out",
    "Take over",
    "Wrap up",
)
DESCRIPTION_TEMPLATES = {
    "Backend": (
        "Index the %1$s tables so that lookups survive %2$s",
        "Move %1$s jobs to a queue worker ahead of %2$s",
        "Transactions in the %1$s service deadlock in %2$s",
        "%3$s the slow %1$s endpoint",
    ),
    "Bug": (
        "The %1$s screen throws an exception after %2$s",
        "Totals in %1$s come out wrong following %2$s",
        "Entries vanish from %1$s in %2$s",
        "%3$s the freeze that customers hit in %1$s",
    ),
    "DevOps": (
        "Rotate the certificates of the %1$s cluster before %2$s",
        "The %1$s rollout stalls in staging during %2$s",
        "Provision spare %1$s nodes for %2$s",
        "%3$s the noisy %1$s monitoring alerts",
    ),
    "Documentation": (
        "The handbook says nothing on %1$s in %2$s",
        "Draft a %1$s tutorial for newcomers",
        "Release notes should mention how %2$s affects %1$s",
        "%3$s the outdated %1$s chapter",
    ),
    "Feature Request": (
        "Customers would like reminders in %1$s before %2$s",
        "Offer saved views in %1$s",
        "Let managers schedule %1$s digests around %2$s",
        "%3$s the wish for custom fields in %1$s",
    ),
    "Testing": (
        "No scenario covers %1$s in %2$s",
        "The %1$s suite passes only on a rerun",
        "Record fresh %1$s fixtures for %2$s",
        "%3$s the skipped %1$s assertions",
    ),
    "UI/UX": (
        "The %1$s icons have too little contrast",
        "Sketch a calmer %1$s wizard for %2$s",
        "Labels overlap on the %1$s screen in %2$s",
        "%3$s the cramped %1$s toolbar",
    ),
}
PRIORITY_HINTS = {
    "Low": ("Nice to have: ", "For a quiet week: ", "Can wait: "),
    "Medium": ("Routine: ", "", ""),
    "High": ("Important: ", "Needed this sprint: ", "Due soon: "),
    "Urgent": ("EMERGENCY: ", "Drop everything: ", "Outage: ", "Escalated: "),
}


def generate_synthetic_tasks(
    task_keys: DataFrame,
    seed: int = DEFAULT_SEED,
    misfiled_share: float = MISLABEL_RATE,
) -> DataFrame:
    """Generate one task for each ``task_id`` and ``team`` in ``task_keys``, without a shuffle."""

    def draw(salt: str) -> Column:
        return uniform("task_id", salt, seed)

    def choose_by_key(
        column: str, options: Mapping[str, Sequence[str]], salt: str
    ) -> Column:
        return uniform_to_choice(
            map_lookup(column, {key: list(values) for key, values in options.items()}),
            draw(salt),
        )

    thresholds = map_lookup(
        "topic",
        {
            topic: list(accumulate(weights))
            for topic, weights in PRIORITY_WEIGHTS.items()
        },
    )
    priority_index = size(
        F.filter(thresholds, lambda threshold: threshold <= draw("priority") * 100)
    )
    template_args = (
        uniform_to_choice(PRODUCT_AREAS, draw("area")),
        uniform_to_choice(SCENARIOS, draw("occasion")),
        uniform_to_choice(ACTION_PHRASES, draw("chore")),
    )
    hint = when(
        draw("hinted") < PRIORITY_HINT_RATE,
        nullif(choose_by_key("priority", PRIORITY_HINTS, "hint"), lit("")),
    )
    sentence_with_hint = concat(
        hint, lower(left("sentence", lit(1))), substr("sentence", lit(2))
    )
    tasks = (
        task_keys.withColumn("topic", uniform_to_choice(CATEGORIES, draw("topic")))
        .withColumn("priority", get(lit(list(PRIORITIES)), priority_index))
        .withColumn(
            "sentence",
            printf(
                choose_by_key("topic", DESCRIPTION_TEMPLATES, "sentence"),
                *template_args,
            ),
        )
        .withColumn("description", coalesce(sentence_with_hint, "sentence"))
        .withColumn(
            "created_on",
            date_add(
                lit(START_DATE), uniform_to_index(DATE_RANGE_DAYS, draw("created"))
            ),
        )
    )
    wrong_category = when(
        draw("misfiled") < misfiled_share,
        choose_by_key("topic", MISLABEL_TARGETS, "misfiled as"),
    )
    due_in_days = (
        map_lookup("priority", SLA_DAYS)
        + DAYS_JITTER.start
        + uniform_to_index(len(DAYS_JITTER), draw("jitter"))
    )
    hours = -HOURS_SCALE * sum(log1p(-draw(f"hours {i}")) for i in range(HOURS_SHAPE))
    return tasks.select(
        "task_id",
        derive_title("description").alias("title"),
        "description",
        coalesce(wrong_category, "topic").alias("category"),
        "priority",
        uniform_to_choice(AGENTS, draw("agent")).alias("assignee"),
        col("created_on").cast("string").alias("created_date"),
        date_add("created_on", due_in_days).cast("string").alias("deadline"),
        F.round(hours, 1).alias("estimated_hours"),
        "team",
    )
