"""Persist fitted models (dataclasses of NumPy arrays) as small tables with one row per parameter."""

from dataclasses import asdict
from typing import TypeVar

import numpy as np

from tagloom.scaling.bounded import create_local_df
from tagloom.sources.store import Store

Fitted = TypeVar("Fitted")

_PARAMETERS_SCHEMA = "name string, shape array<int>, numbers array<double>"


def save_model(store: Store, name: str, model: Fitted) -> None:
    """Save the model under `name`, overwriting any existing version."""
    rows = [
        (field, np.shape(value), np.ravel(value).tolist())
        for field, value in asdict(model).items()
    ]
    store.table(f"models/{name}").replace(
        create_local_df(store.spark, rows, _PARAMETERS_SCHEMA).coalesce(1)
    )


def load_model(store: Store, name: str, model_cls: type[Fitted]) -> Fitted:
    """Load the model saved under `name` as an instance of `model_cls`."""
    rows = store.table(f"models/{name}").read().collect()
    return model_cls(**{row.name: np.reshape(row.numbers, row.shape) for row in rows})
