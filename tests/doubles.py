"""Encoder test doubles and Spark configuration for simulating large tables."""

import os
import sys
import uuid
from dataclasses import dataclass
from pathlib import Path

from pyspark import TaskContext, cloudpickle

from vectorloom import Encoder, limits

# Only the library is shipped to the workers, so these classes must be pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lower the thresholds so that a few dozen rows are too many to broadcast or process in a single task.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    limits.BROADCAST_BYTES.key: -1,
    limits.BLOCK_ROWS.key: 16,
    limits.ROWS_PER_KEY.key: 5,
    limits.EDGES_PER_GROUP.key: 12,
    limits.SMALL_TABLE_BYTES.key: 0,
}


def toy_vector(text):
    return [float(len(text)), float(text.count(" ")), 1.0]


@dataclass(frozen=True)
class FakeEncoder(Encoder):
    """A 3-dimensional encoder that raises on texts containing `poison` and logs all inputs to the `diary` directory."""

    poison: str | None = None
    diary: Path | None = None
    name: str = "toy"
    dimension: int = 3

    def encode(self, texts):
        if self.diary:
            self.diary.mkdir(exist_ok=True)
            (self.diary / uuid.uuid4().hex).write_text("\0".join(texts), "utf-8")
        if self.poison and any(self.poison in text for text in texts):
            raise RuntimeError("cannot encode this")
        return [toy_vector(text) for text in texts]

    def seen(self):
        return sorted(
            text
            for log_file in self.diary.glob("*")
            for text in log_file.read_text("utf-8").split("\0")
        )


class CrashingEncoder(FakeEncoder):
    """An encoder that kills the Python worker process during each task's first attempt."""

    def encode(self, texts):
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return super().encode(texts)


class UnloadableEncoder(FakeEncoder):
    def load(self):
        raise OSError("no model files")
