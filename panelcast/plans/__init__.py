"""Named jobs of the baseball engagement preset, each a function of ``(spark, root)``."""
