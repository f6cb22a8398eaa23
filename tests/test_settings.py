import pytest

from vectorloom import (
    Catalog,
    Database,
    EncodingPolicy,
    Files,
    HashingEncoder,
    SentenceModel,
    Settings,
)


def test_defaults():
    settings = Settings.from_environment({"DB_NAME": "campus"})
    url = "jdbc:postgresql://localhost:5432/campus"
    assert settings.storage == Database(url, "postgres", "", vector_type="vector(384)")
    assert settings.encoder == SentenceModel("all-MiniLM-L6-v2", 384)
    assert settings.policy == EncodingPolicy(
        batch_size=32, max_attempts=3, retry_delay=5
    )


def test_environment_variables_override_defaults():
    settings = Settings.from_environment(
        {
            "OUTPUT_FOLDER": "out",
            "SOURCE_SCHEMA": "raw",
            "VECTOR_SCHEMA": "derived",
            "TABLE_FORMAT": "orc",
            "EMBEDDING_MODEL": "hash-64",
            "EMBEDDING_DIM": "64",
            "BATCH_SIZE": "8",
            "MAX_RETRIES": "2",
            "RETRY_DELAY": "0.5",
            "ROWS_PER_SAVE": "1000",
            "COMMENT_TABLE": "comments",
            "COURSE_EMBEDDING_TABLE": "course_vectors",
        }
    )
    assert settings.storage == Catalog("out", "raw", "derived", "orc")
    assert (settings.encoder, settings.dimension, settings.rows_per_save) == (
        HashingEncoder(64),
        64,
        1000,
    )
    assert settings.policy == EncodingPolicy(8, 2, 0.5)
    names = [
        settings.table_name(name)
        for name in ("survey_comments", "course_embeddings", "courses")
    ]
    assert names == ["comments", "course_vectors", "courses"]


def test_input_folder_selects_file_storage():
    variables = {"INPUT_FOLDER": "in", "OUTPUT_FOLDER": "out", "INPUT_FORMAT": "json"}
    assert Settings.from_environment(variables).storage == Files("in", "out", "json")


@pytest.mark.parametrize(
    "variables", [{}, {"INPUT_FOLDER": "in"}, {"DB_NAME": "campus", "MAX_RETRIES": "0"}]
)
def test_rejects_invalid_settings(variables):
    with pytest.raises(ValueError):
        Settings.from_environment(variables)


def test_repr_omits_password():
    # Dummy password, used only in this test.
    settings = Settings.from_environment(
        {"DB_NAME": "campus", "DB_PASSWORD": "not-a-real-one"}
    )
    assert "not-a-real-one" not in repr(settings)
