"""Writers: lake layers, stream appends, topic messages, warehouse loads, CSV, models, metrics, run log."""
