"""Fault injection for testing how warehouse jobs recover after a crash."""

import shutil
from pathlib import Path

from tillhouse.storage import Table, Warehouse


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def copy_warehouse(warehouse, target_dir):
    return shutil.copytree(
        to_local_path(warehouse.root), target_dir, dirs_exist_ok=True
    )


class Stopped(Exception):
    """Simulates a node failure."""


class FailingWarehouse(Warehouse):
    """Calls ``before`` and ``after`` with the table name and version on publish; raises ``Stopped`` if either returns true."""

    def __init__(
        self,
        spark,
        root,
        before=lambda name, version: False,
        after=lambda name, version: False,
    ):
        super().__init__(spark, root)
        self.before, self.after = before, after

    def table(self, spec):
        return _FailingTable(self, spec)


class _FailingTable(Table):
    def __init__(self, warehouse, spec):
        super().__init__(warehouse.spark, warehouse.root, spec)
        self._warehouse = warehouse

    def publish(self, draft, run_at=None, batch_id=None):
        if self._warehouse.before(self.spec.name, draft):
            raise Stopped(self.spec.name)
        version = super().publish(draft, run_at, batch_id)
        if self._warehouse.after(self.spec.name, version):
            raise Stopped(self.spec.name)
        return version
