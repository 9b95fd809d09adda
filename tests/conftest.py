import pytest

from chatlens.operators.enrichment import Enricher
from chatlens.operators.joins import BROADCAST_SETTING
from chatlens.operators.language import LanguageDetector
from tests import made_up
from tests.support import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, configure):
    """Run a test with the default settings, and again with broadcast joins disabled."""
    if request.param == "shuffle":
        configure(BROADCAST_SETTING, "0")
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def enrich(spark):
    return Enricher(made_up.MODEL, LanguageDetector(made_up.profiles(spark)))
