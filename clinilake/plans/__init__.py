"""End-to-end jobs over folders of tables: the warehouse build, concept-map
application and the ready-to-run query jobs of :mod:`clinilake.plans.jobs`."""
