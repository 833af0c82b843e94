"""tripflow: bike-share trip analytics on Apache Spark.

Jobs live in ``tripflow.plans`` (each a function of a Spark session and a
folder of tables); the building blocks they compose are in ``sources``,
``operators``, ``functions``, ``streaming`` and ``sinks``.
"""
