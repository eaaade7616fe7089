"""DataFrame operators: envelopes, rules, routing, dimensions, audit, logs and topics."""
