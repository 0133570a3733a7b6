"""Inference pipeline that classifies new tasks from their text and recommends an assignee."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deskroute.functions.text import has_text
from deskroute.models.category import CategoryModel
from deskroute.models.priority import PriorityModel
from deskroute.operators.cleaning import with_clean_text
from deskroute.operators.routing import SERVING_STYLE, recommend
from deskroute.sources import layout
from deskroute.sources.profile_json import read_profiles


@dataclass(frozen=True)
class Triage:
    """The category model, priority model and agent profiles shared by batch and streaming triage."""

    category_model: CategoryModel
    priority_model: PriorityModel
    profiles: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Triage":
        """Load artifacts from the training output directory, raising ``MissingResultError`` if any are missing."""
        return cls(
            profiles=read_profiles(spark, f"{model_dir}/{layout.AGENT_PROFILES}"),
            category_model=CategoryModel.load(
                spark, f"{model_dir}/{layout.CATEGORY_MODEL}"
            ),
            priority_model=PriorityModel.load(
                spark, f"{model_dir}/{layout.PRIORITY_MODEL}"
            ),
        )

    def classify(self, submissions: DataFrame) -> DataFrame:
        """Return non-blank submissions with a predicted ``category`` and ``priority``, replacing existing labels."""
        texts = submissions.filter(has_text("description")).select(
            "submission_id", "team", "description"
        )
        categorized = self.category_model.predict(with_clean_text(texts), "category")
        return self.priority_model.predict(categorized, "priority").drop("clean_text")

    def route(self, classified: DataFrame) -> DataFrame:
        """Recommend an assignee for each row returned by ``classify``. The input is scanned multiple times."""
        renames = {
            "category": "predicted_category",
            "priority": "predicted_priority",
            "assignee": "recommended_assignee",
        }
        return (
            recommend(classified, self.profiles, SERVING_STYLE)
            .drop("score")
            .withColumnsRenamed(renames)
        )
