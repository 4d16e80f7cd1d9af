"""Progress tracking for ordered jobs: each micro-batch's steps and high-water mark, stored with the checkpoint."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from mastwatch.sources import files


class BatchPlan(NamedTuple):
    """The input files for each of a batch's ``steps``, numbered from ``first_step``, and the high-water mark."""

    first_step: int
    steps: list[list[str]]
    reached: Any

    def followed_by(self, steps: list[list[str]], position: Any) -> BatchPlan:
        return BatchPlan(
            self.first_step + len(self.steps),
            steps,
            self.reached if position is None else position,
        )


class ProgressTracker:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._planned: list[str] = []

    def _stored(self, batch_id: int) -> BatchPlan | None:
        plan_json = files.read_text(self._spark, f"{self._folder}/{batch_id}/plan")
        return None if plan_json is None else BatchPlan(*json.loads(plan_json))

    def steps_to_do(
        self, batch_id: int, build_plan: Callable[[BatchPlan], BatchPlan]
    ) -> Iterator[tuple[int, list[str]]]:
        """Yield the ID and file paths of each pending step. A step is committed when the caller requests the next.

        Each batch is planned once and the plan is persisted, so a replay uses the same steps regardless
        of cluster size and skips those already committed.
        """
        batch_dir = f"{self._folder}/{batch_id}"
        if (plan := self._stored(batch_id)) is None:
            plan = build_plan(
                self._stored(batch_id - 1) or BatchPlan(batch_id, [], None)
            )
            files.write_text(self._spark, f"{batch_dir}/plan", json.dumps(plan))
            self._planned.append(batch_dir)
        committed_steps = set(files.list_names(self._spark, batch_dir))
        for step_id, paths in enumerate(plan.steps, plan.first_step):
            if str(step_id) not in committed_steps:
                yield step_id, paths
                files.make_folder(self._spark, f"{batch_dir}/{step_id}")
        while len(self._planned) > 2:
            files.remove(self._spark, self._planned.pop(0))
