"""Run test modules in parallel worker processes, each with its own Spark session.

Nearly every test runs a long series of tiny Spark jobs, so it uses only about one core.
"""

from __future__ import annotations

import multiprocessing
import warnings
from concurrent.futures import ProcessPoolExecutor, as_completed
from itertools import groupby
from typing import Any

import pytest


class _Worker:
    """Per-process pytest plugin that collects test reports instead of printing them."""

    current: _Worker

    def __init__(self, session: pytest.Session) -> None:
        _Worker.current, self.items, self.config = self, session.items, session.config
        self.reports: list[dict[str, Any]] = []
        plugin_manager = self.config.pluginmanager
        capture_manager = plugin_manager.get_plugin("capturemanager")
        capture_manager.stop_global_capturing()
        capture_manager.start_global_capturing()
        plugin_manager.get_plugin("terminalreporter")._tw.write = lambda *_, **__: None
        plugin_manager.register(self)

    def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
        hook = self.config.hook
        self.reports.append(
            hook.pytest_report_to_serializable(config=self.config, report=report)
        )


def _run_module(numbers: list[int]) -> list[dict[str, Any]]:
    worker = _Worker.current
    worker.reports = []
    items = [worker.items[index] for index in numbers]
    # Passing the session as the last nextitem tears down module fixtures but keeps session ones.
    for item, next_item in zip(items, [*items[1:], items[0].session]):
        item.ihook.pytest_runtest_protocol(item=item, nextitem=next_item)
    return worker.reports


def run_in_processes(session: pytest.Session, max_workers: int) -> bool:
    """Run and report tests in parallel, or return False with fewer than two workers or modules."""
    items, config = session.items, session.config
    modules = [
        list(group) for _, group in groupby(range(len(items)), lambda i: items[i].path)
    ]
    if min(max_workers, len(modules)) < 2:
        return False
    config._tmp_path_factory.getbasetemp()
    # Safe to fork: no test has run yet, so the only other threads are idle library thread pools.
    warnings.filterwarnings("ignore", ".*is multi-threaded", DeprecationWarning)
    context = multiprocessing.get_context("fork")
    with ProcessPoolExecutor(max_workers, context, _Worker, (session,)) as pool:
        largest_first = sorted(modules, key=len, reverse=True)
        for future in as_completed(
            pool.submit(_run_module, indices) for indices in largest_first
        ):
            for data in future.result():
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=data
                )
                config.hook.pytest_runtest_logreport(report=report)
            if session.shouldfail:
                pool.shutdown(cancel_futures=True)
                raise session.Failed(session.shouldfail)
    return True
