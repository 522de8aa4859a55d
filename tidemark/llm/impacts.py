"""Impact lists of a shard of documents, searched by the Best Position Algorithm.

Each term has a list of its documents, highest impact first.  A search reads
the lists side by side and looks up every document it meets in all lists at
once, which also marks the document's positions there as seen.  What no list
has shown yet lies past the unbroken run of seen positions at its start, so the
impacts there bound the score of every unknown document.  This bound is lower
than that of the positions read last, and the search ends once it is below the
score of the last wanted document; equal scores are still read, since the
smaller id comes first.
"""

from __future__ import annotations

import numpy as np

#: Positions of each list read in the first step; every later step reads twice as many.
FIRST_READ = 64


class ImpactLists:
    """The lists of ``terms`` terms over ``documents`` documents, both numbered from 0."""

    def __init__(self, term: np.ndarray, document: np.ndarray, impact: np.ndarray, terms: int, documents: int):
        order = np.lexsort((-impact, term))
        self.documents = document[order]
        self.impacts = np.append(impact[order], 0)
        self.starts = np.searchsorted(term[order], np.arange(terms + 1))
        # Where each document is in each list; past the end, with no impact, if it isn't there.
        self.places = np.full((terms, documents), len(order), dtype=np.int32)
        self.places[term[order], self.documents] = np.arange(len(order))

    def best(self, terms: np.ndarray, repeats: np.ndarray, wanted: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that include all of the ``wanted`` best, given the scores ``known`` from elsewhere.

        A score sums the impacts of different ``terms``, each as often as ``repeats`` says.
        """
        starts, sizes = self.starts[terms], np.diff(self.starts)[terms]
        longest = int(sizes.max(initial=0))
        seen = np.zeros((len(terms), longest + 1), dtype=bool)
        scores = np.full(self.places.shape[1], -1, dtype=np.int64)
        read, step = 0, FIRST_READ
        while read < longest:
            parts = [self.documents[a:b] for a, b in zip(starts + read, starts + np.minimum(sizes, read + step)) if a < b]
            met = np.unique(np.concatenate(parts))
            met = met[scores[met] < 0]
            places = self.places[terms][:, met]
            scores[met] = repeats @ self.impacts[places]
            row, column = np.nonzero(places < len(self.documents))
            seen[row, places[row, column] - starts[row]] = True
            first = seen.argmin(axis=1)
            bound = repeats @ np.where(first < sizes, self.impacts[np.minimum(starts + first, len(self.documents))], 0)
            found = np.concatenate([known, scores[scores > 0]])
            if len(found) >= wanted and bound < np.partition(found, -wanted)[-wanted]:
                break
            read, step = read + step, 2 * step
        document = np.flatnonzero(scores > 0)
        return document, scores[document]
