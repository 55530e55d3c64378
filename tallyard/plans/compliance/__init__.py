"""Jobs for calendar rule enforcement, audit logging and compliance reporting."""
