"""Saving and loading fitted models."""

from __future__ import annotations


def save_model(model, uri: str, overwrite: bool = False) -> None:
    """Store any MLlib model at ``uri`` (local, HDFS or object store).

    An existing model is replaced only when ``overwrite`` is set; otherwise
    saving over it fails instead of silently keeping the old one.
    """
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(uri)


def load_model(model_class, uri: str):
    """Load a model saved with ``save_model``, given its class."""
    return model_class.load(uri)
