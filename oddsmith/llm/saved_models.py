"""Save and load trained models so that they can be reused across crawls and Spark sessions.

A model directory contains ``model.json`` and a Parquet table for each component that grows with the corpus, such as
Bloom filter segments or index codes. Spark writes and reads these tables; they are never collected to the driver.
Loading a model does not execute any code from the directory.
"""

from __future__ import annotations

import json
from dataclasses import fields
from itertools import count
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oddsmith.llm.automata import Automaton
from oddsmith.llm.bit_codes import Quantiser
from oddsmith.llm.bloom import CountFilter
from oddsmith.llm.credentials import Format, FormatModel
from oddsmith.llm.domains import DomainModel
from oddsmith.llm.language_model import LanguageModel
from oddsmith.llm.licence_templates import Template
from oddsmith.llm.licences import LicenceModel, NgramFeatures
from oddsmith.llm.mixing import Mixture
from oddsmith.llm.neighbours import Index
from oddsmith.llm.personal_data import Extractor
from oddsmith.llm.quality_classifier import QualityModel, Ramps
from oddsmith.llm.quality_rules import Condition
from oddsmith.llm.toxicity import ToxicityModel
from oddsmith.sources import files

MODEL_FILE = "model.json"

_MODEL_CLASSES = (
    DomainModel,
    Extractor,
    FormatModel,
    LanguageModel,
    LicenceModel,
    QualityModel,
    ToxicityModel,
)
_COMPONENT_CLASSES = (
    Automaton,
    Condition,
    CountFilter,
    Format,
    Index,
    Mixture,
    NgramFeatures,
    Quantiser,
    Ramps,
    Template,
)
_CLASSES_BY_NAME = {cls.__name__: cls for cls in (*_MODEL_CLASSES, *_COMPONENT_CLASSES)}


def save_model(spark: SparkSession, model: Any, model_dir: str) -> None:
    """Save a trained model, a list of rules, a mixture or an index. Raise ``FileExistsError`` if ``model_dir`` is not empty.

    ``model.json`` is written last, so an interrupted save cannot be mistaken for a complete model.
    """
    if not files.is_missing_or_empty(spark, model_dir):
        raise FileExistsError(f"{model_dir} is not empty.")
    table_names = (f"table_{index}" for index in count())

    def serialize(value: Any) -> Any:
        match value:
            case np.generic():
                return value.item()
            case None | int() | float() | str():
                return value
            case list():
                return list(map(serialize, value))
            case tuple():
                return {"tuple": serialize(list(value))}
            case set():
                return {"set": serialize(sorted(value))}
            case dict():
                return {"dict": serialize(list(map(list, value.items())))}
            case np.ndarray():
                return {
                    "array": value.ravel().tolist(),
                    "dtype": value.dtype.name,
                    "shape": value.shape,
                }
            case DataFrame():
                name = next(table_names)
                value.write.parquet(f"{model_dir}/{name}")
                return {"table": name, "schema": value.schema.jsonValue()}
            case _ if type(value) in _CLASSES_BY_NAME.values():
                serialized_fields = {
                    field.name: serialize(getattr(value, field.name))
                    for field in fields(value)
                }
                return {"class": type(value).__name__, "fields": serialized_fields}
        raise TypeError(f"A {type(value).__name__} is no part of a model.")

    files.write_text(spark, f"{model_dir}/{MODEL_FILE}", json.dumps(serialize(model)))


def load_model(spark: SparkSession, model_dir: str) -> Any:
    """Load a model written by :func:`save_model`. Its tables are read lazily from ``model_dir`` on each use."""

    def deserialize(serialized: Any) -> Any:
        match serialized:
            case list():
                return list(map(deserialize, serialized))
            case {"tuple": items}:
                return tuple(deserialize(items))
            case {"set": items}:
                return set(deserialize(items))
            case {"dict": pairs}:
                return dict(deserialize(pairs))
            case {"array": values, "dtype": dtype, "shape": shape}:
                return np.array(values, dtype).reshape(shape)
            case {"table": name, "schema": schema}:
                return spark.read.schema(StructType.fromJson(schema)).parquet(
                    f"{model_dir}/{name}"
                )
            case {"class": name, "fields": values} if name in _CLASSES_BY_NAME:
                return _CLASSES_BY_NAME[name](
                    **{field: deserialize(value) for field, value in values.items()}
                )
            case dict():
                raise ValueError(f"{model_dir} does not hold a corpus model.")
        return serialized

    return deserialize(json.loads(files.read_text(spark, f"{model_dir}/{MODEL_FILE}")))
