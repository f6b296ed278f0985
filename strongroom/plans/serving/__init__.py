"""Tables and views that make the vault easy to query: current rows, history, bridges, facts."""
