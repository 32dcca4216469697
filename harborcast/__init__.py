"""harborcast: Spark jobs for customs declarations and seaport cargo time series.

Sub-packages: ``sources`` (reading, cleaning and publishing tables),
``functions`` (column expressions), ``operators`` (DataFrame-in,
DataFrame-out panel operators), ``plans`` (ready-made queries over the stored
tables) and ``streaming`` (incremental monthly totals).
"""

__version__ = "0.1.0"
