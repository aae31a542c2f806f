from __future__ import annotations

import pytest
from pyspark.sql.udf import UserDefinedFunction


@pytest.fixture
def without_python_tasks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail the test as soon as a Python UDF is created, whether for a staged or a returned DataFrame."""
    monkeypatch.setattr(
        UserDefinedFunction,
        "__init__",
        lambda *_, **__: pytest.fail("Python in a task"),
    )
