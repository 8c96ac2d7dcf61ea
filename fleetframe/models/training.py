"""Shared ML utilities: the holdout split, feature vectors and model persistence."""

from collections.abc import Iterable, Mapping

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, md5, struct

from fleetframe.sources.files import Location
from fleetframe.sources.tables import MissingTableError
from fleetframe.sources.warehouse import Warehouse

_VERSION = "version"


def is_holdout() -> Column:
    """Flag a deterministic 25% of vehicles as holdout, so that no vehicle is used for both training and testing."""
    return md5("vin") < "4"


def feature_vector(expressions: Iterable[str]) -> Column:
    return array_to_vector(
        array(*(expr(f"double({expression})") for expression in expressions))
    )


def build_zero_feature_examples(
    spark: SparkSession, num_features: int, label_weights: Mapping[float, float]
) -> DataFrame:
    """Build one weighted example per label with all-zero ``features``, for fitting an intercept-only model."""
    examples = (
        struct(lit(label).alias("label"), lit(weight).alias("weight"))
        for label, weight in label_weights.items()
    )
    return spark.range(1, numPartitions=1).select(
        inline(array(*examples)), feature_vector("0" * num_features).alias("features")
    )


def _model_folder(warehouse: Warehouse, name: str) -> Location:
    return warehouse.root / "models" / name


def save_model(model: Model, warehouse: Warehouse, name: str) -> None:
    """Save the model as the next version under ``models/<name>``."""
    model_dir = _model_folder(warehouse, name)
    staging_dir = model_dir.hidden_child()
    model.save(staging_dir.path)
    staging_dir.publish_as(model_dir.next_numbered(_VERSION))


def load_model(model_class: type[Model], warehouse: Warehouse, name: str) -> Model:
    """Load the latest saved version of the model."""
    model_dir = _model_folder(warehouse, name)
    versions = model_dir.numbered(_VERSION)
    if not versions:
        raise MissingTableError(f"there is no model at {model_dir.path}")
    return model_class.load((model_dir / f"{_VERSION}={versions[-1]}").path)
