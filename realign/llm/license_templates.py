"""License wording in template markup: texts and notices that :mod:`realign.llm.licenses` looks for.

``<<optional>> ... <<end>>`` marks wording that may be missing and ``<<any>>``
a place for other words, such as names.
"""

# Notices that name a license in a few fixed words.
PHRASES = {
    "mit phrase": ("mit", "under the MIT license"),
    "apache phrase": ("apache-2", "Apache license version 2"),
    "cc-by-nc phrase": ("cc-by-nc", "CC BY NC"),
}

_BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
<<optional>>1.<<end>> Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.
<<optional>>2.<<end>> Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_END = "THIS SOFTWARE IS PROVIDED BY <<any>> AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES"

# Whole licenses and the notices their authors ask for.
LICENSES = {
    "mit text": ("mit", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<optional>>(including the next paragraph)<<end>> shall be included
in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND"""),
    "isc text": ("isc", """
Permission to use, copy, modify, and<<optional>>/or<<end>> distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    "bsd 2 text": ("bsd-2-clause", f"{_BSD_START} {_BSD_END}"),
    "bsd 3 text": ("bsd-3-clause", f"""{_BSD_START} <<optional>>3.<<end>> Neither the name of <<any>> may be used to endorse
or promote products derived from this software without specific prior written permission. {_BSD_END}"""),
    "apache notice": ("apache-2", """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License."""),
    "gpl notice": ("gpl", "GNU General Public License"),
    "gpl 2 notice": ("gpl-2", "GNU General Public License <<optional>>as published by the Free Software Foundation; either<<end>> version 2"),
    "gpl 3 notice": ("gpl-3", "GNU General Public License <<optional>>as published by the Free Software Foundation, either<<end>> version 3"),
    "cc-by-nc notice": ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    "cc-by-sa notice": ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
}
