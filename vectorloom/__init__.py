"""Keep vector embeddings of tables up to date on Spark, and search them by similarity."""

from vectorloom.encoders import Encoder, HashingEncoder, SentenceModel
from vectorloom.entities import (
    COMMENTS,
    COURSES,
    INSTRUCTORS,
    RATINGS,
    Entity,
    Relation,
)
from vectorloom.settings import Catalog, Database, EncodingPolicy, Files, Settings

__all__ = [
    "COMMENTS",
    "COURSES",
    "INSTRUCTORS",
    "RATINGS",
    "Catalog",
    "Database",
    "Encoder",
    "EncodingPolicy",
    "Entity",
    "Files",
    "HashingEncoder",
    "Relation",
    "SentenceModel",
    "Settings",
]
