"""Notice templates and phrases for detecting common licenses."""

from typing import NamedTuple


class NoticeTemplate(NamedTuple):
    """A license notice template.

    ``needs`` lists required words and ``unless`` lists excluded words, which disambiguate similar
    licenses.
    """

    label: str
    text: str
    needs: str = ""
    unless: str = ""


# License names, matched as consecutive words anywhere in a document.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "General Public License as published by the Free Software Foundation"
)
_CREATIVE_COMMONS_GRANT = "licensed under a Creative Commons Attribution {} License"

# Standard license notices and common one-line statements.
NOTICES = (
    NoticeTemplate("mit", "Released under the MIT License"),
    NoticeTemplate("mit", "Licensed under the MIT License"),
    NoticeTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    NoticeTemplate("apache", "Licensed under the Apache License, Version 2.0"),
    NoticeTemplate(
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements",
    ),
    NoticeTemplate(
        "gpl", "licensed under the GNU General Public License", unless="lesser affero"
    ),
    NoticeTemplate("gpl", _GNU_GRANT.format(""), unless="lesser affero"),
    NoticeTemplate("lgpl", "GNU Lesser General Public License"),
    NoticeTemplate("lgpl", _GNU_GRANT.format("Lesser"), needs="lesser"),
    NoticeTemplate("agpl", "GNU Affero General Public License"),
    NoticeTemplate("agpl", _GNU_GRANT.format("Affero"), needs="affero"),
    NoticeTemplate("gfdl", "under the terms of the GNU Free Documentation License"),
    NoticeTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    NoticeTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        needs="fee",
    ),
    NoticeTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        needs="mozilla",
    ),
    NoticeTemplate(
        "epl",
        "made available under the terms of the Eclipse Public License",
        needs="eclipse",
    ),
    NoticeTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        needs="unencumbered",
    ),
    NoticeTemplate("cc0", "CC0 1.0 Universal"),
    NoticeTemplate("cc-by", "Licensed under CC BY", unless="nc sa nd"),
    NoticeTemplate("cc-by-sa", "Licensed under CC BY-SA", unless="nc"),
    NoticeTemplate("cc-by-nd", "Licensed under CC BY-ND", unless="nc"),
    NoticeTemplate("cc-by-nc", "Licensed under CC BY-NC"),
    NoticeTemplate(
        "cc-by",
        _CREATIVE_COMMONS_GRANT.format(""),
        unless="noncommercial sharealike noderivatives",
    ),
    NoticeTemplate(
        "cc-by-sa", _CREATIVE_COMMONS_GRANT.format("ShareAlike"), unless="noncommercial"
    ),
    NoticeTemplate(
        "cc-by-nd",
        _CREATIVE_COMMONS_GRANT.format("NoDerivatives"),
        unless="noncommercial",
    ),
    NoticeTemplate("cc-by-nc", _CREATIVE_COMMONS_GRANT.format("NonCommercial")),
    NoticeTemplate("all-rights-reserved", "All rights reserved"),
)
