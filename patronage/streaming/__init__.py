"""Structured Streaming jobs that keep stored tables up to date from the feeds.

Late messages must be processed and duplicates detected no matter how late they arrive, so no watermark can
bound the state. The jobs therefore keep their state in a ``Store`` rather than on executors, and commit each
micro-batch to it as one load.
"""
