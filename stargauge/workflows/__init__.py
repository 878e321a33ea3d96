"""Resumable multi-step pipelines that read from input paths and write to an output directory."""
