"""Multi-step batch jobs that read sources and write to table stores: extract, load, publish and export."""
