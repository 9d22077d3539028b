"""Relational building blocks composed into the jobs of ``rivulet.plans`` and ``rivulet.streaming``."""
