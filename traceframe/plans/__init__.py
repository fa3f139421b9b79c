"""Named jobs over a trace store folder: ``job(spark, root, **params) -> DataFrame``."""
