"""Preparing text corpora for language-model training: filtering, removing
repeated text, scoring, mixing and packing documents as Spark jobs."""
