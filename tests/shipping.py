"""Helpers to verify that UDFs do not require this package to be installed on the executors."""

import subprocess
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark import cloudpickle
from pyspark.sql import udf

_UNPICKLE_SCRIPT = """
import pickle, sys
from pyspark.core import broadcast

sys.modules["paysieve"] = None
broadcast._from_id = lambda number: None
pickle.load(sys.stdin.buffer)
"""


@contextmanager
def shipping_only_closures() -> Iterator[None]:
    """Assert that the block serializes at least one UDF and that all unpickle without ``paysieve``."""
    with patch.object(udf, "_wrap_function", wraps=udf._wrap_function) as wrap_spy:
        yield
    udf_funcs = [call.args[1] for call in wrap_spy.call_args_list]
    assert udf_funcs
    subprocess.run(
        [sys.executable, "-c", _UNPICKLE_SCRIPT],
        input=cloudpickle.dumps(udf_funcs),
        check=True,
    )
