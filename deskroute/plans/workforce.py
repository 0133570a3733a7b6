"""Jobs for agent workload and category affinity, based on the task history or on profile files saved by teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deskroute.operators import profiles
from deskroute.operators.cleaning import cleaned
from deskroute.operators.scoring import summarize_team_loads, build_workload_table
from deskroute.sources import layout, profile_json
from deskroute.sources.inputs import read_input, read_tasks
from deskroute.sources.storage import materialize, write_table

__all__ = [
    "agent_affinity_matrix",
    "agent_profiles_build",
    "agent_workload",
    "profile_files_read",
    "team_load_summary",
    "team_roster",
]


def _load_profile_files(spark: SparkSession, input_dir: str) -> DataFrame:
    return profile_json.parse_profile_files(
        read_input(spark, input_dir, "profile_files")
    )


def load_history_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the profile table from the task history."""
    return profiles.build_profiles(
        cleaned(read_tasks(spark, input_dir), "team", "assignee", "category")
    )


def load_saved_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the profile table from each team's latest valid profile file."""
    return profile_json.build_profiles_from_documents(
        profile_json.get_latest_documents(_load_profile_files(spark, input_dir))
    )


def save_profiles(cleaned_tasks: DataFrame, folder: str) -> DataFrame:
    """Save one JSON profile per team, and return a row for each agent and each of the team's categories."""
    counts = materialize(
        profiles.with_workload_and_affinity(
            profiles.count_by_team_category(cleaned_tasks)
        )
    )
    profile_json.write_profiles(
        profiles.build_profiles_from_counts(counts), f"{folder}/{layout.AGENT_PROFILES}"
    )
    return counts.filter(col("category").isNotNull())


def agent_profiles_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each agent's workload and category affinities from the history, and save them as JSON per team.

    Returns one row per agent and category found in the team, including zero counts. Workload is the agent's number
    of cleaned tasks, with or without a category, and affinity is the fraction of those tasks in a category. The saved
    ``agent_profiles`` list agents by descending workload and overwrite any existing profiles.
    """
    folder = layout.resolve_output_folder(spark, output_dir, "agent_profiles_build")
    return save_profiles(
        cleaned(read_tasks(spark, input_dir), "team", "assignee", "category"), folder
    )


def agent_workload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each agent's workload with the team average and flag overloaded agents.

    Returns one row per agent. Overloaded means strictly above 1.15 times the average. Unassigned tasks are excluded.
    """
    return build_workload_table(
        cleaned(read_tasks(spark, input_dir), "team", "assignee")
    )


def team_load_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the workload distribution within each team.

    Returns one row per team with the range, mean and population standard deviation of its workloads. These
    statistics are null for teams with no assigned tasks.
    """
    return summarize_team_loads(
        cleaned(read_tasks(spark, input_dir), "team", "assignee")
    )


def profile_files_read(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each team's latest valid profile file and write invalid files to ``rejected_profile_files``.

    Returns one row per agent in the file's workload object and category listed for any of those agents. Missing
    affinities default to 0. If a team's latest file is invalid, its most recent valid file is used.
    """
    folder = layout.resolve_output_folder(spark, output_dir, "profile_files_read")
    write_table(
        profile_json.get_rejected_files(_load_profile_files(spark, input_dir)),
        f"{folder}/rejected_profile_files",
    )
    affinities = profiles.explode_affinities(load_saved_profiles(spark, input_dir))
    return affinities.select(
        "team", "agent", "category", "file_id", "list_position", "workload", "affinity"
    )


def team_roster(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each team's roster from its saved profile, ranked by descending workload.

    Returns one row per agent in the workload object, with a title-cased display name.
    """
    return profiles.build_roster(load_saved_profiles(spark, input_dir))


def agent_affinity_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot each team's saved affinities into a matrix with agents as rows and categories as columns.

    Returns one row per agent in the affinity object. Stored values are unchanged, and missing values are null.
    """
    return profiles.build_affinity_matrix(
        profile_json.get_latest_documents(_load_profile_files(spark, input_dir))
    )
