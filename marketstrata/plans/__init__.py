"""Model dependencies and the pipeline runs that build and publish models layer by layer."""
