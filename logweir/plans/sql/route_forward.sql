SELECT source_project, line FROM lines WHERE routed
