"""Failure injection for testing streaming query recovery."""

import pytest
from pyspark.errors import StreamingQueryException

from emberline.streaming import runner


def run_stream_with_restart(job, *args, after_merge, **kwargs):
    """Run a stream with one file per micro-batch, fail its second batch, then restart it and return the result."""
    original_merge = runner.merge_together
    trigger_config = runner.Pace(files_per_batch=1)

    def merge_with_failure(batch_df, routes, batch_label):
        if batch_label != "batch 1" or after_merge:
            original_merge(batch_df, routes, batch_label)
        if batch_label == "batch 1":
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "merge_together", merge_with_failure)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(*args, pace=trigger_config, **kwargs)
    return job(*args, pace=trigger_config, **kwargs)
