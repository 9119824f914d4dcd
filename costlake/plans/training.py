"""Training and scoring jobs for the next-day cost model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from costlake.models import next_day
from costlake.plans.lake import Lake


def train_next_day_model(lake: Lake, examples: DataFrame) -> None:
    """Train on ``examples`` and save the model to the lake as the latest version."""
    model = next_day.train(examples)
    with lake.next_day_models.writing() as folder:
        model.save(folder)


def score_next_day(lake: Lake, examples: DataFrame) -> DataFrame:
    """Predict the cost of ``examples`` with the latest saved model."""
    folder = lake.next_day_models.current()
    if folder is None:
        raise FileNotFoundError(
            f"No model has been saved in {lake.next_day_models.location}"
        )
    return next_day.score(PipelineModel.load(folder), examples)
