"""carepulse: clinical quality analytics over FHIR R4 bundles on Spark.

``carepulse.jobs`` holds one job per query, each taking ``(spark, folder)``;
``carepulse.warehouse.Warehouse`` composes the models for one measurement
period; the subpackages hold the building blocks (``functions``, ``sources``,
``operators``, ``plans``, ``streaming``).
"""
