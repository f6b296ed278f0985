"""Strongroom: an insert-only Data Vault warehouse built on Spark DataFrames and Parquet."""

from strongroom.model import Hub, KeyMap, Link, Model, Satellite, Source, Step
from strongroom.sources.landing import Extracts
from strongroom.vault import Vault

__all__ = [
    "Extracts",
    "Hub",
    "KeyMap",
    "Link",
    "Model",
    "Satellite",
    "Source",
    "Step",
    "Vault",
]
