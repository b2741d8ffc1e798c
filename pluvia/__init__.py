"""Spark jobs relating purchase-day weather to e-commerce sales.

``pluvia.jobs`` holds one function per job taking ``(spark, base_dir)``; the
sub-packages hold the readers, column rules, operators, plans and streams
those jobs are built from.
"""
