"""Run job steps in order, checkpointing progress so that an interrupted run can resume."""

import logging
import time
from collections.abc import Callable, Mapping

from getsuji.sources.filesystem import HadoopPath
from getsuji.sources.scratch import temporary_scratch

log = logging.getLogger(__name__)

Steps = Mapping[str, Callable[[], object]]


def run_steps(progress_dir: HadoopPath, steps: Steps, retry_delay: float = 0) -> None:
    """Resume the previous run if it was interrupted, then start a new run of all steps.

    A failed step is retried once after `retry_delay` seconds; a second failure aborts the run. Each completed step
    writes a marker file under `progress_dir`. A run can be interrupted after a step completes but before its marker
    is written, so steps must be idempotent.
    """
    run_ids = progress_dir.names()
    if run_ids:
        _run_pending_steps(progress_dir / run_ids[-1], steps, retry_delay)
    next_run_id = int(run_ids[-1]) + 1 if run_ids else 1
    _run_pending_steps(progress_dir / f"{next_run_id:08d}", steps, retry_delay)


@temporary_scratch()
def _run_pending_steps(run: HadoopPath, steps: Steps, retry_delay: float) -> None:
    completed_steps = run.names()
    for name, step in steps.items():
        if name in completed_steps:
            continue
        log.info("%s: starting %s", run.path, name)
        try:
            step()
        except Exception:
            log.exception(
                "%s: %s failed and is retried in %g s", run.path, name, retry_delay
            )
            time.sleep(retry_delay)
            step()
        run.publish(name)
