"""marketlens: marketplace sales analytics as Spark DataFrame jobs.

Sources are read with declared schemas (:mod:`marketlens.sources`), cleaned
and joined into a sales fact (:mod:`marketlens.operators`), and turned into
report, map, text and forecast tables by the jobs in :mod:`marketlens.plans`
and the streaming jobs in :mod:`marketlens.streaming`.
"""

__version__ = "0.1.0"
