import inspect
import io

import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer


class RestrictedPickler(cloudpickle.Pickler):
    def reducer_override(self, value):
        module = (
            value.__name__
            if inspect.ismodule(value)
            else getattr(value, "__module__", None)
        ) or ""
        assert module.startswith("chatlens.llm") or not module.startswith(
            "chatlens"
        ), value
        return super().reducer_override(value)


@pytest.fixture(autouse=True)
def executors_need_no_copy_of_the_package(monkeypatch):
    """Fail a test if its task closures reference library code that is not pickled by value."""
    original_dumps = CloudPickleSerializer.dumps

    def validate_and_dump(serializer, task):
        RestrictedPickler(io.BytesIO()).dump(task)
        return original_dumps(serializer, task)

    monkeypatch.setattr(CloudPickleSerializer, "dumps", validate_and_dump)
