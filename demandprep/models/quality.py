"""Logging and storage of model evaluation metrics."""

import json
import logging

from demandprep.sources.storage import Location

METRICS_FILE = "quality.json"

log = logging.getLogger(__name__)


def report_metrics(metrics: dict, model_dir: Location) -> dict:
    """Log the metrics, write them to the model directory as JSON, and return them."""
    log.info("quality of the model in %s: %s", model_dir.path, metrics)
    (model_dir / METRICS_FILE).write_text(json.dumps(metrics, indent=2))
    return metrics
