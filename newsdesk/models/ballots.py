"""Adding up the votes of a headline's words inside the task that holds the headline."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Tasks carry the code that they run, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TALLIES_AT_ONCE = 1 << 18


def tally_votes(
    words: pa.ListArray, brought: pa.ListArray, common: pa.Table
) -> pa.Array:
    """Give each headline's desk with the most votes; ties go to the smaller desk.

    A ballot is a desk and its vote. A headline casts those that it `brought` along, and for each
    of its `words` the `ballots` of that `word` in `common`. Without any ballot its desk is null.
    """
    shared = common["ballots"].combine_chunks()
    lists = pa.concat_arrays([brought.cast(shared.type), shared])
    names, votes = lists.flatten().flatten()
    desks = pc.unique(names).sort()
    if not len(desks):
        return pa.nulls(len(words), desks.type)
    pairs = pa.StructArray.from_arrays(
        [pc.index_in(names, desks), votes], ["desk", "vote"]
    )
    numbered = pa.ListArray.from_arrays(lists.offsets, pairs)

    places = pc.index_in(words.flatten(), common["word"])
    own = np.arange(len(words))
    voters = np.append(own, pc.list_parent_indices(words).filter(places.is_valid()))
    sources = np.append(own, places.drop_null().to_numpy() + len(words))
    winners = _select_top_desks(voters, sources, numbered, len(words), len(desks))
    return desks.take(pa.array(winners, mask=winners < 0))


def _select_top_desks(
    voters: np.ndarray, sources: np.ndarray, lists: pa.ListArray, rows: int, desks: int
) -> np.ndarray:
    """Give each row's winning desk number or -1; row `voters[i]` casts `lists[sources[i]]`."""
    order = np.argsort(voters, kind="stable")
    step = max(1, TALLIES_AT_ONCE // desks)
    voters = voters[order]
    sources = sources[order]
    winners = np.full(rows, -1)
    for first in range(0, rows, step):
        tallies = np.zeros(step * desks, np.int64)
        named = np.zeros(step * desks, bool)
        start, end = np.searchsorted(voters, [first, first + step])
        for at in range(start, end, step):
            cast = lists.take(sources[at : min(at + step, end)])
            desk, vote = (field.to_numpy() for field in cast.flatten().flatten())
            cells = (
                voters[at + pc.list_parent_indices(cast).to_numpy()] - first
            ) * desks + desk
            np.add.at(tallies, cells, vote)
            named[cells] = True
        # A desk whose votes were rounded to nothing still beats one that no ballot names.
        scores = (tallies + named).reshape(step, desks)
        voted = np.flatnonzero(scores.any(axis=1))
        winners[first + voted] = scores.argmax(axis=1)[voted]
    return winners
