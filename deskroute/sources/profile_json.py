"""Agent profiles as JSON: ``{"affinity": {agent: {category: share}}, "workload": {agent: open tasks}}``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    forall,
    from_json,
    inline,
    isnotnull,
    json_array_length,
    lit,
    map_from_arrays,
    map_values,
    max_by,
    posexplode_outer,
    size,
    struct,
    try_element_at,
    when,
)

from deskroute.functions.text import has_text
from deskroute.sources.storage import require_complete, write_json

PROFILE_SCHEMA = (
    "affinity map<string, map<string, double>>, workload map<string, bigint>"
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _null_as_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def parse_profile_files(files: DataFrame) -> DataFrame:
    """Parse ``json_text`` into ``affinity`` and ``workload``, adding a ``rejection`` reason (null if valid)."""
    # from_json ignores content after the first value, so wrap the text in an array to detect trailing content.
    is_single_value = json_array_length(concat(lit("["), "json_text", lit(",0]"))) == 2
    is_valid_workload = (size("workload") > 0) & forall(
        map_values("workload"), lambda load: load >= 0
    )
    is_valid_affinity = forall(
        map_values("affinity"), lambda shares: forall(map_values(shares), isnotnull)
    )
    rejection = (
        when(~has_text("json_text"), "empty file")
        .when(~_null_as_false(is_single_value), "not complete JSON")
        .when(
            ~_null_as_false(is_valid_workload),
            "workload is not a non-empty object of counts",
        )
        .when(
            ~_null_as_false(is_valid_affinity),
            "affinity is not an object of objects of numbers",
        )
    )
    # Use a generator so the JSON is parsed once instead of once per filter that references the result.
    parsed = files.select(
        "*", inline(array(from_json("json_text", PROFILE_SCHEMA, _STRICT_JSON)))
    )
    return parsed.withColumn("rejection", rejection)


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows from ``parse_profile_files`` with their rejection reasons."""
    invalid = parsed.filter(col("rejection").isNotNull())
    return invalid.select(
        "file_id", "team", "saved_at", "json_text", col("rejection").alias("reason")
    )


def get_latest_documents(parsed: DataFrame) -> DataFrame:
    """Return each team's latest valid file as ``team``, ``file_id``, ``affinity`` and ``workload``."""
    latest = max_by(
        struct("file_id", "affinity", "workload"), struct("saved_at", "file_id")
    )
    return (
        parsed.filter(col("rejection").isNull())
        .groupBy("team")
        .agg(latest.alias("file"))
        .select("team", "file.*")
    )


def build_profiles_from_documents(documents: DataFrame) -> DataFrame:
    """Explode team documents into one profile per ``workload`` key, passing other columns through."""
    agents = documents.select(
        "*", posexplode_outer("workload").alias("index", "agent", "load")
    )
    return agents.filter(col("agent").isNotNull()).select(
        *(name for name in documents.columns if name not in ("affinity", "workload")),
        "agent",
        col("load").alias("workload"),
        coalesce(try_element_at("affinity", col("agent")), create_map()).alias(
            "affinities"
        ),
        (col("index") + 1).alias("list_position"),
    )


def write_profiles(profiles: DataFrame, path: str) -> None:
    """Write profiles as JSON Lines, one document per team, with agents ordered by ``list_position``."""
    agents = collect_list(struct("list_position", "agent", "workload", "affinities"))
    sorted_agents = array_sort(
        agents, lambda left, right: left["list_position"] - right["list_position"]
    )
    teams = profiles.groupBy("team").agg(sorted_agents.alias("agents"))
    documents = teams.select(
        "team",
        map_from_arrays("agents.agent", "agents.affinities").alias("affinity"),
        map_from_arrays("agents.agent", "agents.workload").alias("workload"),
    )
    write_json(documents, path)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read profiles written by ``write_profiles``."""
    require_complete(spark, path, "agent profiles", made_by="agent_profiles_build")
    return build_profiles_from_documents(
        spark.read.schema(f"team string, {PROFILE_SCHEMA}").json(path, mode="FAILFAST")
    )
