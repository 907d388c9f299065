"""Exact cosine similarity between sparse vectors, without materializing all pairs.

* ``vectors`` packs postings into unit vectors and deduplicates them.
* ``shards`` partitions targets by content and determines which shards each probe must search.
* ``routing`` co-locates probes and targets in cells of bounded size.
* ``sweep`` does the same for two large inputs, without replicating either.
* ``cell`` scores one cell within a task and emits only the top matches.
* ``neighbors`` builds neighbour lists and edge tables from those matches.
"""
