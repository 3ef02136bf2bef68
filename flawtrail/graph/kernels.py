"""The steps that run inside a task, each on a slice of a graph whose size the caller has bounded."""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks receive these functions by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A block is rows of (role, node, other, value). An EDGE leads from node to other and adds value. A SEED starts
# value at node in channel other. ENTRY and EXIT mark the nodes where edges cross the border of the block.
EDGE, SEED, ENTRY, EXIT = range(4)
BLOCK_COLUMNS = ["role", "node", "other", "value"]

_ENTRIES_PER_PASS = 128


def _to_record_batch(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    columns = np.array(rows, dtype=np.int64).reshape(len(rows), len(names)).T
    return pa.record_batch([pa.array(column) for column in columns], names=names)


def _rows(batches: Iterable[pa.RecordBatch], names: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(batch[name].to_numpy(zero_copy_only=False).tolist() for name in names)
        )


class _Block:
    """A range of nodes with the edges inside it. Every edge leads to a higher node."""

    def __init__(self, batches: Iterable[pa.RecordBatch]):
        self.successors = defaultdict(list)
        self.seeds = defaultdict(list)
        self.border = {ENTRY: set(), EXIT: set()}
        for role, node, other, value in _rows(batches, BLOCK_COLUMNS):
            if role == EDGE:
                self.successors[node].append((other, value))
            elif role == SEED:
                self.seeds[other].append((node, value))
            else:
                self.border[role].add(node)

    def flow(self, seeds: Iterable[tuple], merge: Callable) -> dict:
        """The value at every node that the seeds reach."""
        values = {}
        for node, value in seeds:
            values[node] = merge(values[node], value) if node in values else value
        waiting = sorted(values)
        while waiting:
            node = heappop(waiting)
            for successor, weight in self.successors.get(node, ()):
                arriving = values[node] + weight if weight else values[node]
                if successor in values:
                    values[successor] = merge(values[successor], arriving)
                else:
                    values[successor] = arriving
                    heappush(waiting, successor)
        return values

    def shortcuts(self, limit: int) -> list[tuple] | None:
        """The heaviest path from each entry to each exit it reaches, as edges; None if there are over ``limit``."""
        entries = sorted(self.border[ENTRY])
        edges = []
        for start in range(0, len(entries), _ENTRIES_PER_PASS):
            sources = entries[start : start + _ENTRIES_PER_PASS]
            lengths = self.flow(
                zip(sources, np.where(np.eye(len(sources)), 0.0, -np.inf)), np.maximum
            )
            for node in self.border[EXIT] & lengths.keys():
                reaching = np.flatnonzero(np.isfinite(lengths[node]))
                edges += [
                    (EDGE, sources[i], node, int(lengths[node][i]))
                    for i in reaching
                    if sources[i] != node
                ]
                if len(edges) > limit:
                    return None
        return edges


def sweep_block(
    batches: Iterable[pa.RecordBatch], merge: Callable
) -> Iterator[pa.RecordBatch]:
    """(node, channel, value) for everything that the seeds of a block reach inside it."""
    block = _Block(batches)
    for channel, seeds in block.seeds.items():
        values = block.flow(seeds, merge)
        yield _to_record_batch(
            ["node", "channel", "value"],
            [(node, channel, value) for node, value in values.items()],
        )


def contract_block(
    batches: Iterable[pa.RecordBatch], merge: Callable
) -> Iterator[pa.RecordBatch]:
    """Rows that act on the rest of the graph as this block does: shortcuts, and its own values at its exits.

    A block whose shortcuts would outnumber its edges keeps the edges, so contracting never adds any.
    """
    block = _Block(batches)
    if not block.border[EXIT]:
        return
    edges = block.shortcuts(limit=sum(map(len, block.successors.values())))
    if edges is None:
        edges = [
            (EDGE, node, *edge)
            for node, successors in block.successors.items()
            for edge in successors
        ]
    yield _to_record_batch(BLOCK_COLUMNS, edges)
    for channel, seeds in block.seeds.items():
        values = block.flow(seeds, merge)
        leaving = block.border[EXIT] & values.keys()
        yield _to_record_batch(
            BLOCK_COLUMNS, [(SEED, node, channel, values[node]) for node in leaving]
        )


def link_to_roots(
    batches: Iterable[pa.RecordBatch], max_nodes: int
) -> Iterator[pa.RecordBatch]:
    """Replace (node, root) links by links to the smallest node they connect, holding about ``max_nodes`` at a time."""
    parent: dict = {}

    def root_of(node):
        while (above := parent.get(node, node)) != node:
            parent[node] = parent.get(above, above)
            node = parent[node]
        return node

    def drain(schema: pa.Schema) -> pa.RecordBatch:
        nodes = list(parent)
        stars = pa.record_batch(
            [nodes, [root_of(node) for node in nodes]], schema=schema
        )
        parent.clear()
        return stars

    for batch in batches:
        for link in _rows([batch], ["node", "root"]):
            low, high = sorted(map(root_of, link))
            if low != high:
                parent[high] = low
        if len(parent) >= max_nodes:
            yield drain(batch.schema)
    if parent:
        yield drain(batch.schema)
