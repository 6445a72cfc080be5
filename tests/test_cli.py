"""The command-line job runner rejects malformed job names before starting Spark."""

import pytest

from shoplens.__main__ import main


@pytest.mark.parametrize("job", ["product_performance", ""])
def test_job_must_name_module_and_function(job):
    with pytest.raises(SystemExit):
        main([job, "/data/in", "/data/out"])


def test_missing_arguments_are_reported():
    with pytest.raises(SystemExit):
        main(["gold.product_performance"])
