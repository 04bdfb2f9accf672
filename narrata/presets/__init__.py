"""Presets: schema, column policy, codebooks and wording of a survey."""
