"""Full refresh pipeline: CSV extracts to staging, then the cleaned layer, then the marts.

Each run persists its configuration on start, and each layer is committed with the number of the
run that built it. An interrupted run can therefore be resumed from the warehouse folder alone.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict
from functools import partial

from tallyard.plans.cleaning import STANDARD_RULES, CleaningRules, build_cleaned_layer
from tallyard.plans.marts import build_marts
from tallyard.plans.staging import load_folder
from tallyard.storage.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)


def refresh(
    warehouse: Warehouse,
    folder: str,
    delimiter: str = ",",
    encoding: str = "utf-8",
    rules: CleaningRules = STANDARD_RULES,
    stop_after: str = "dm",
) -> None:
    """Start a new run on the extracts in `folder`, building layers up to and including `stop_after`.

    The run stops at the first failed step, raising `BrokenFileError` or `MalformedValueError`
    for invalid data. Downstream layers keep their last successfully published tables.
    """
    if stop_after not in warehouse.layers:
        raise ValueError(f"stop_after must be one of {', '.join(warehouse.layers)}")
    run_log = _open_run_log(warehouse)
    source = {"folder": str(folder), "delimiter": delimiter, "encoding": encoding}
    run_log.commit(
        {},
        {
            "run": run_log.notes.get("run", 0) + 1,
            "attempt": 1,
            "source": source,
            "rules": asdict(rules),
        },
    )
    _run_pending_steps(warehouse, run_log.notes, stop_after)


def resume(warehouse: Warehouse) -> None:
    """Resume the latest run from its first incomplete step, skipping completed layers."""
    run_log = _open_run_log(warehouse)
    if not run_log.notes:
        raise LookupError(f"no refresh was ever started in {warehouse.root}")
    run_log.commit({}, {"attempt": run_log.notes["attempt"] + 1})
    _run_pending_steps(warehouse, run_log.notes, "dm")


def _open_run_log(warehouse: Warehouse) -> Layer:
    return Layer.at(warehouse.spark, warehouse.root, "runs")


def _run_pending_steps(
    warehouse: Warehouse, run_metadata: Mapping, stop_after: str
) -> None:
    steps = {
        "stg": partial(load_folder, warehouse.stg, **run_metadata["source"]),
        "dds": partial(
            build_cleaned_layer,
            warehouse,
            CleaningRules.from_dict(run_metadata["rules"]),
        ),
        "dm": partial(build_marts, warehouse),
    }
    for layer, step in steps.items():
        if warehouse.layers[layer].notes.get("run") != run_metadata["run"]:
            step(notes={"run": run_metadata["run"], "attempt": run_metadata["attempt"]})
            log.info(
                "Run %d, attempt %d, published %s",
                run_metadata["run"],
                run_metadata["attempt"],
                layer,
            )
        if layer == stop_after:
            break
