"""Feed normalisers: captured payloads to readings.

Every feed is parsed into one *outcome* row per payload row: the payload's
identity, a rejection ``reason`` (NULL when accepted) and an array of
checkpoint items.  All guards are array predicates on the parsed body, so a
bad poll is rejected whole without a shuffle; accepted items are exploded
and reduced to one row per payload and checkpoint (the larger value when a
lane is reported twice), which also makes repeated payload rows count once.
"""
