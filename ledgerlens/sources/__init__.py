"""Reading raw tables with declared schemas, landing files, load generators and result sinks."""
