"""Save and load fitted models and indexes so that later jobs can reuse them without refitting."""

import io
import pickle
import uuid
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from skylag.sources.filesystem import Folder

Model = TypeVar("Model")

_PARAMETERS_FILE = "parameters.pickle"


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a model to a directory that is independent of the session and its checkpoint directory.

    Spark writes the model's DataFrames, which may be as large as the corpus, as Parquet. The
    remaining bounded-size state is pickled last, so an interrupted save leaves no loadable model
    and is safe to retry. An existing model is never overwritten.
    """
    directory = Folder(spark, path)
    if directory.contains(_PARAMETERS_FILE):
        raise FileExistsError(directory.path)

    class ModelPickler(pickle.Pickler):
        def persistent_id(self, obj: object) -> tuple[str, str] | None:
            if not isinstance(obj, DataFrame):
                return None
            name = f"table-{uuid.uuid4().hex}"
            obj.write.parquet(f"{directory.path}/{name}")
            return name, obj.schema.toDDL()

    buffer = io.BytesIO()
    ModelPickler(buffer).dump(model)
    directory.create(_PARAMETERS_FILE, buffer.getvalue())


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a ``model_class`` instance written by ``save_model``, reading its tables in place.

    Unpickling the parameters can execute arbitrary code, so only load trusted directories.
    """
    directory = Folder(spark, path)
    if not directory.contains(_PARAMETERS_FILE):
        raise FileNotFoundError(f"no model has been saved in {directory.path}")

    class ModelUnpickler(pickle.Unpickler):
        def persistent_load(self, table_ref: tuple[str, str]) -> DataFrame:
            name, schema = table_ref
            return spark.read.schema(schema).parquet(f"{directory.path}/{name}")

    model = ModelUnpickler(io.BytesIO(directory.read_bytes(_PARAMETERS_FILE))).load()
    if not isinstance(model, model_class):
        raise TypeError(
            f"{directory.path} holds a {type(model).__name__}, not a {model_class.__name__}"
        )
    return model
