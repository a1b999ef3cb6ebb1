"""The delivery dashboard: a cached delivery view and the figures computed from it.

The view (completed facts joined to their location) is held in the executors' memory and reused by
every filter change until it is older than the time-to-live; then it is released and rebuilt
from the tables. What is held is a copy of its own, written to the shared folder: Spark would let
any query over the same tables use a cached view of them, and so see old rows. Parts of the copy that
memory has no room for, or that go with an executor, are read from the folder again. Each figure is
a small aggregate over the view.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from freightline.operators import metrics, views
from freightline.session import stage

VIEW_TTL_SECONDS = 3600.0

log = logging.getLogger(__name__)


class CachedView:
    """A DataFrame in memory, rebuilt by ``build`` once it is ``ttl`` seconds old."""

    def __init__(self, build: Callable[[], DataFrame], ttl: float = VIEW_TTL_SECONDS, clock=time.monotonic):
        self._build = build
        self.ttl = ttl
        self._clock = clock
        self._df: DataFrame | None = None
        self._built_at = 0.0
        self.builds = 0

    def get(self) -> DataFrame:
        now = self._clock()
        if self._df is None or now - self._built_at >= self.ttl:
            self.release()
            self._df = stage(self._build(), "delivery-view").persist(StorageLevel.MEMORY_ONLY)
            self._built_at = now
            self.builds += 1
        return self._df

    def release(self) -> None:
        """Free the memory; the next call of ``get`` builds the view anew."""
        if self._df is not None:
            self._df.unpersist()
            self._df = None


@dataclass
class DeliveryReport:
    kpis: DataFrame
    mode_days: DataFrame
    mode_days_long: DataFrame
    late_by_region: DataFrame
    top_late_regions: DataFrame
    market_region_rollup: DataFrame

    def render(self) -> dict[str, list]:
        """Compute the three breakdowns a page shows next to the KPIs.

        Each is bounded by the number of modes, of regions or of (market, region) pairs, not
        by the number of items, so their rows are brought to the Spark driver.
        """
        figures = {
            "mode_days_long": self.mode_days_long.collect(),
            "top_late_regions": self.top_late_regions.orderBy("rank").collect(),
            "market_region_rollup": self.market_region_rollup.collect(),
        }
        for name, rows in figures.items():
            log.info("%s: %d rows", name, len(rows))
        return figures


class DeliveryDashboard:
    """Figures of completed deliveries for a market selection and a shipping mode."""

    def __init__(self, facts: Callable[[], DataFrame], locations: Callable[[], DataFrame], ttl: float = VIEW_TTL_SECONDS):
        self.view = CachedView(lambda: views.delivery_view(facts(), locations()), ttl)

    def filtered(self, markets: Iterable[str | None] | None = None, mode: str | None = views.ALL_MODES) -> DataFrame:
        """The view for ``markets`` (default: the first three markets seen) and ``mode``."""
        return views.filter_shipping_mode(views.select_markets(self.view.get(), markets), mode)

    def report(self, markets: Iterable[str | None] | None = None, mode: str | None = views.ALL_MODES) -> DeliveryReport:
        rows = self.filtered(markets, mode)
        per_mode = metrics.mode_days(rows)
        per_region = metrics.late_by_region(rows)
        return DeliveryReport(
            kpis=metrics.kpis(rows),
            mode_days=per_mode,
            mode_days_long=metrics.mode_days_long(per_mode),
            late_by_region=per_region,
            top_late_regions=metrics.top_late_regions(per_region),
            market_region_rollup=metrics.market_region_rollup(rows),
        )
