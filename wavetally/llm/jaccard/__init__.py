"""An exact self-join of documents by the Jaccard similarity of their word shingles.

`join` has the entry points. `neighbourhoods` groups candidate documents by prefix filtering,
`regions` partitions those groups into Voronoi regions that fit in a task, `dense` handles regions
that pivots cannot split, and `geometry` has the per-region computations that run inside tasks.
"""
