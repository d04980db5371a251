"""Registry of the jobs and live views that can be run by name."""

import inspect
import pkgutil
from collections.abc import Callable
from datetime import UTC, date, datetime
from importlib import import_module
from types import UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from quotemill.streaming.alerts import PriceAlerts
from quotemill.streaming.dedup import FirstArrivals
from quotemill.streaming.lateness import LateRouter
from quotemill.streaming.quotes import LiveCandles, PriceBoard
from quotemill.streaming.recorder import TopicRecorder
from quotemill.streaming.traffic import HotSymbols, PublishBursts, SlidingBreadth

# Streaming jobs that require only a topic and a folder.
LIVE_VIEWS = {
    "alerts": PriceAlerts,
    "board": PriceBoard,
    "breadth": SlidingBreadth,
    "bursts": PublishBursts,
    "candles": LiveCandles,
    "first-arrivals": FirstArrivals,
    "hot-symbols": HotSymbols,
    "lateness": LateRouter,
    "recording": TopicRecorder,
}

_PACKAGES = ("plans", "streaming", "quality", "market", "models")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map names to the public functions that take ``spark, data_dir`` and return a DataFrame."""
    jobs_by_name = {}
    for package in (import_module(f"quotemill.{name}") for name in _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs_by_name.update(inspect.getmembers(import_module(module.name), _is_job))
    return jobs_by_name


def parse_job_parameter(job: Callable[..., DataFrame], name: str, text: str) -> object:
    """Parse ``text`` as the value of an optional job parameter; datetimes default to UTC."""
    parsers = {str: str, Literal: str, int: int, float: float}
    parsers |= {date: date.fromisoformat, datetime: _instant}
    parameter_parsers = {}
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        hint = parameter.annotation
        hint = (
            get_args(hint)[0]
            if isinstance(hint, UnionType)
            else get_origin(hint) or hint
        )
        if hint in parsers:
            parameter_parsers[parameter.name] = parsers[hint]
    if name not in parameter_parsers:
        raise ValueError(
            f"{job.__name__} takes {sorted(parameter_parsers)}, not {name!r}"
        )
    return parameter_parsers[name](text)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_job_parameters = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_parameters and signature.return_annotation is DataFrame
