"""Streaming jobs that process input files as they arrive and persist their state in a dataset.

Each job takes `dataset`, like the batch workflows, and a trigger configuration, `pace`. By default a
stream processes the available input and returns its result; restarting it on the same dataset resumes
where it stopped.

Late rows must always be counted, so a watermark could never evict state. State is therefore stored in
tables rather than in executor memory, and is committed atomically with each micro-batch's output.
"""
