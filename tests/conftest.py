import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from hypothesis import Phase, settings

from earshot import schemas
from earshot.operators.sentiment import Lexicon
from earshot.session import build_local_session
from tests.odd_tables import LEXICON, EdgeCaseRowGenerator, write_tables
from tests.support import SimulatedCrash, create_df

# Each example is a Spark job over many generated rows, so a few are enough and shrinking would take minutes.
settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, phases=[Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session with task retries and an unusual time zone, since results must not depend on either."""
    session = build_local_session(
        8,
        {
            "spark.master": "local[8,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), EdgeCaseRowGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def lexicon(spark) -> Lexicon:
    return Lexicon(create_df(spark, schemas.LEXICON, LEXICON))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_at(monkeypatch):
    """Provide a context manager that patches the named function to raise ``SimulatedCrash`` and expects the crash."""

    def raise_crash(*args, **kwargs):
        raise SimulatedCrash

    @contextmanager
    def inject_crash(target: str):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(target, raise_crash)
            yield

    return inject_crash
